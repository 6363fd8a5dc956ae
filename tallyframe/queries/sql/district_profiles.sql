SELECT district_id, column_name, count(*) AS row_count, 100 * avg(high) AS high_percent,
       count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM @lenient_measures WHERE district_id IS NOT NULL GROUP BY ALL
