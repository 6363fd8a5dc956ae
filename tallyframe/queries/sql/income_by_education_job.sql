SELECT education, count(*) AS row_count, avg(coalesce(income = '>50K', false)::INT) AS high_rate,
       row_number() OVER (ORDER BY high_rate, education) AS place
FROM @delivery_rows
WHERE headed AND NOT overlong AND native_country IS NOT NULL AND education IS NOT NULL
GROUP BY education
