WITH observations AS (
  SELECT {'district_id': district_id, 'column_name': column_name} AS table_id, level AS a, label AS b
  FROM @census_levels WHERE district_id IS NOT NULL AND label IS NOT NULL
)
SELECT unnest(table_id), n, if(v IS NULL, NULL, chi2) AS chi2, v FROM @chi_square
