WITH vocabulary AS @census_vocabulary
SELECT intake_id, column_name, coalesce(levels, 0)::INT AS width, hot_index
FROM @intake_levels
LEFT JOIN vocabulary USING (column_name, level)
LEFT JOIN (SELECT column_name, count(*) AS levels FROM vocabulary GROUP BY ALL) USING (column_name)
