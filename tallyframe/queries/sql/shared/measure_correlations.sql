SELECT column_a, column_b, @pearson AS r
FROM (SELECT a.column_name AS column_a, b.column_name AS column_b FROM @measure_columns a, @measure_columns b)
LEFT JOIN @measure_pairs USING (column_a, column_b)
GROUP BY ALL
