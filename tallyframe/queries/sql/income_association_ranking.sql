WITH observations AS (
  SELECT column_name AS table_id, level AS a, label AS b
  FROM @categorical_columns LEFT JOIN @census_levels USING (column_name)
)
SELECT column_name, n, if(v IS NULL, NULL, chi2) AS chi2, v,
       row_number() OVER (ORDER BY round(v, 12) NULLS LAST, listed) AS place
FROM @chi_square JOIN @categorical_columns ON table_id = column_name
