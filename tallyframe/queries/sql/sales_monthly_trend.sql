WITH points AS (
  SELECT region, month, 12 * month[1:4]::INT + month[6:7]::INT AS x, sum(amount)::BIGINT AS total
  FROM sales_records
  WHERE region IS NOT NULL AND amount IS NOT NULL AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
  GROUP BY region, month
)
SELECT region, month, total, nullif(regr_slope(total, x) OVER line, 'NaN') AS slope,
       avg(total) OVER line + slope * (x - avg(x) OVER line) AS trend_total
FROM points WINDOW line AS (PARTITION BY region)
