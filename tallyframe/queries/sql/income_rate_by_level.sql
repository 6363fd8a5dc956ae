SELECT column_name, level, count(*) AS row_count, sum(high) / count(*) AS high_rate,
       row_number() OVER (PARTITION BY column_name ORDER BY high_rate, level) AS place
FROM @lenient_levels WHERE level IS NOT NULL GROUP BY column_name, level
