WITH pairs AS (
  SELECT column_name, label AS x, value AS y
  FROM @numeric_columns LEFT JOIN @census_numbers USING (column_name)
), correlations AS (
  SELECT column_name, count(x + y) AS n, @pearson AS r FROM pairs GROUP BY column_name
), tests AS (
  SELECT *, CASE WHEN n > 2 THEN n - 2 END AS dof,
         CASE WHEN abs(r) < 1 - 1e-15 THEN r * sqrt(dof / (1 - r * r)) END AS t_stat
  FROM correlations
)
SELECT column_name, n, r, CASE WHEN n > 2 AND r IS NOT NULL THEN coalesce(@two_sided_p, 0) END AS p
FROM tests
