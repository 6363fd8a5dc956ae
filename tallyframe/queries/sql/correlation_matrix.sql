WITH pairs AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
  FROM @census_numbers a JOIN @census_numbers b USING (record_id)
)
SELECT column_a, column_b, count(x + y) AS n, @pearson AS r
FROM (SELECT a.column_name AS column_a, b.column_name AS column_b FROM @numeric_columns a, @numeric_columns b)
LEFT JOIN pairs USING (column_a, column_b)
GROUP BY ALL
