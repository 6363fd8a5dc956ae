SELECT district_id, education, count(*) AS row_count, sum(high) / count(*) AS high_rate
FROM @lenient_census WHERE district_id IS NOT NULL AND education IS NOT NULL
GROUP BY district_id, education
QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY high_rate DESC, education) = 1
