SELECT district_id, column_a, column_b, count(x + y) AS n, @pearson AS r
FROM @measure_pairs WHERE district_id IS NOT NULL AND in_order GROUP BY ALL
