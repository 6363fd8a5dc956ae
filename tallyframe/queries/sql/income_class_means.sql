SELECT label, column_name, count(value) AS value_count, avg(value) AS mean
FROM @census_numbers WHERE label IS NOT NULL GROUP BY ALL
