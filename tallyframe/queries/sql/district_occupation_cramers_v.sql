WITH observations AS (
  SELECT 0 AS table_id, district_id AS a, occupation AS b FROM @clean_census UNION ALL SELECT 0, NULL, NULL
)
SELECT n, levels_a AS district_levels, levels_b AS occupation_levels, chi2, v FROM @chi_square
