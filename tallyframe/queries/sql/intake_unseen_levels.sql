SELECT column_name, level, count(*) AS row_count, count(*) / (SELECT count(*) FROM census_intake) AS share
FROM @intake_levels intake ANTI JOIN @census_levels census USING (column_name, level)
WHERE level IS NOT NULL
GROUP BY column_name, level
