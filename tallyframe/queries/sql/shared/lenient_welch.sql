WITH samples AS (
  SELECT column_name AS test_id, high AS side, value
  FROM @measure_columns LEFT JOIN @lenient_measures USING (column_name)
)
SELECT test_id AS column_name, * EXCLUDE (test_id) FROM @welch
