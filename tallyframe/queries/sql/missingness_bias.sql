WITH gaps AS (
  SELECT column_name, value IS NULL AS a, label AS b FROM @census_numbers WHERE label IS NOT NULL
  UNION ALL
  SELECT column_name, level IS NULL, label FROM @census_levels WHERE label IS NOT NULL
), observations AS (
  SELECT column_name AS table_id, a, b
  FROM (SELECT column_name FROM @numeric_columns UNION ALL SELECT column_name FROM @categorical_columns)
  LEFT JOIN gaps USING (column_name)
), sides AS (
  SELECT table_id, count(*) FILTER (a) AS missing_count, count(*) FILTER (NOT a) AS present_count,
         avg(b) FILTER (a) AS high_rate_missing, avg(b) FILTER (NOT a) AS high_rate_present
  FROM observations GROUP BY table_id
)
SELECT table_id AS column_name, sides.* EXCLUDE (table_id), if(v IS NULL, NULL, chi2) AS chi2, v
FROM sides JOIN @chi_square USING (table_id)
