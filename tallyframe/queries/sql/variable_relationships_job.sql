WITH against_income AS (
  WITH observations AS (
    SELECT column_name AS table_id, level AS a, income AS b
    FROM @categorical_columns LEFT JOIN @lenient_levels USING (column_name)
  )
  SELECT column_name, v, row_number() OVER (ORDER BY round(v, 12) NULLS LAST, listed) AS place
  FROM @chi_square JOIN @categorical_columns ON table_id = column_name
), paired AS (
  WITH observations AS (
    SELECT [a.column_name, b.column_name] AS table_id, a.level AS a, b.level AS b
    FROM @lenient_levels a JOIN @lenient_levels b USING (record_id)
    UNION ALL
    SELECT [a.column_name, b.column_name], NULL, NULL FROM @categorical_columns a, @categorical_columns b
  )
  SELECT * FROM @chi_square WHERE NOT list_contains(table_id, 'native_country')
), hours AS (
  WITH observations AS (SELECT sex AS box, hours_per_week AS value FROM @lenient_census)
  SELECT * FROM @boxes
)
SELECT 'correlation' AS panel, column_a AS subject, column_b AS metric, r AS value FROM @measure_correlations
UNION ALL
SELECT 'income', column_name, unnest(['v', 'place']), unnest([v, place]) FROM against_income
UNION ALL
SELECT 'pairs', table_id[1], table_id[2], if(table_id[1] = table_id[2], 1, v) FROM paired
UNION ALL
SELECT 'hours_box', box, unnest(['q1', 'median', 'q3', 'low', 'high', 'outliers']),
       unnest([q1, median, q3, whisker_low, whisker_high, outlier_count])
FROM hours
