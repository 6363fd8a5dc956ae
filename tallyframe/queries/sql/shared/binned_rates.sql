WITH observations AS (SELECT * FROM @census_numbers WHERE label IS NOT NULL),
rates AS (
  SELECT column_name, bin, lower_edge, upper_edge,
         count(*) AS row_count, avg(value) AS mean_value, 100 * avg(label) AS high_percent
  FROM observations JOIN @decile_bins USING (column_name)
  WHERE value <= upper_edge AND (value > lower_edge OR bin = 0)
  GROUP BY ALL
)
SELECT *, intercept + slope * mean_value AS trend_percent
FROM (
  SELECT *, nullif(regr_slope(high_percent, mean_value) OVER line, 'NaN') AS slope,
         nullif(regr_intercept(high_percent, mean_value) OVER line, 'NaN') AS intercept
  FROM rates WINDOW line AS (PARTITION BY column_name)
)
