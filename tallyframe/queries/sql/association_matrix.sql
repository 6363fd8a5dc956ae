WITH pairs AS (
  SELECT [a.column_name, b.column_name] AS table_id, a.level AS a, b.level AS b
  FROM @census_levels a JOIN @census_levels b USING (record_id)
), observations AS (
  SELECT * FROM pairs
  UNION ALL
  SELECT [a.column_name, b.column_name], NULL, NULL FROM @categorical_columns a, @categorical_columns b
)
SELECT table_id[1] AS column_a, table_id[2] AS column_b, n, if(column_a = column_b, 1, v) AS v
FROM @chi_square
