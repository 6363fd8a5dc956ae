WITH samples AS (
  SELECT column_name AS test_id, 1 AS side, value FROM @intake_numbers
  UNION ALL
  SELECT column_name, 0, value FROM @numeric_columns LEFT JOIN @census_numbers USING (column_name)
), observations AS (
  SELECT column_name AS table_id, level AS a, 'intake' AS b FROM @intake_levels
  UNION ALL
  SELECT column_name, level, 'census' FROM @categorical_columns LEFT JOIN @census_levels USING (column_name)
)
SELECT test_id AS column_name, n_low AS n_census, n_high AS n_intake, t_stat, p, NULL AS v FROM @welch
UNION ALL
SELECT table_id, count(a) FILTER (b = 'census'), count(a) FILTER (b = 'intake'), NULL, NULL, v
FROM observations JOIN @chi_square USING (table_id)
GROUP BY table_id, v
