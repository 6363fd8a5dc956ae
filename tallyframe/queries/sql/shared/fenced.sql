-- `observations` (box, value, ...) with the quartiles and fences of their box.
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM observations JOIN (
  SELECT box, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM observations GROUP BY box
) USING (box)
WHERE value IS NOT NULL
