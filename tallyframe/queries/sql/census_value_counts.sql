SELECT column_name, level, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, level) AS place
FROM (
  SELECT column_name, level FROM @census_levels
  UNION ALL
  SELECT 'income', rtrim(income, '.') FROM @clean_census
)
WHERE level IS NOT NULL
GROUP BY column_name, level
