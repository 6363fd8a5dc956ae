WITH samples AS (
  SELECT column_name AS test_id, label AS side, value
  FROM @numeric_columns LEFT JOIN @census_numbers USING (column_name)
)
SELECT test_id AS column_name, * EXCLUDE (test_id) FROM @welch
