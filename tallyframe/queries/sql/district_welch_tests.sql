WITH samples AS (
  SELECT {'district_id': district_id, 'column_name': column_name} AS test_id, high AS side, value
  FROM @lenient_measures WHERE district_id IS NOT NULL
)
SELECT unnest(test_id), * EXCLUDE (test_id) FROM @welch
