WITH observations AS (
  SELECT 0 AS table_id, sex AS a, label AS b FROM @clean_census UNION ALL SELECT 0, NULL, NULL
)
SELECT n, levels_a AS sex_levels, levels_b AS label_levels, chi2, levels_a = 2 AND levels_b = 2 AS corrected
FROM @chi_square
