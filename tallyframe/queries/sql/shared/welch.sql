-- Welch's test of side 1 minus side 0 for each test_id of `samples` (test_id, side, value).
WITH sides AS (
  SELECT test_id,
         count(value) FILTER (side = 1) AS n_high, count(value) FILTER (side = 0) AS n_low,
         avg(value) FILTER (side = 1) AS mean_high, avg(value) FILTER (side = 0) AS mean_low,
         var_samp(value) FILTER (side = 1) / n_high AS a, var_samp(value) FILTER (side = 0) / n_low AS b
  FROM samples GROUP BY test_id
), tests AS (
  SELECT * EXCLUDE (a, b),
         CASE WHEN a + b > 0 THEN (mean_high - mean_low) / sqrt(a + b) END AS t_stat,
         CASE WHEN a + b > 0 THEN pow(a + b, 2) / (a * a / (n_high - 1) + b * b / (n_low - 1)) END AS dof
  FROM sides
)
SELECT *, coalesce(p < 0.05, false) AS significant FROM (SELECT *, @two_sided_p AS p FROM tests)
