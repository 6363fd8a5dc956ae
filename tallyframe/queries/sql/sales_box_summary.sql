WITH observations AS (SELECT region AS box, amount AS value FROM sales_records)
SELECT box AS region, * EXCLUDE (box) FROM @boxes
