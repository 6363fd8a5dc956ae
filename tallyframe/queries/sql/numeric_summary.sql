SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM @numeric_columns LEFT JOIN @census_numbers USING (column_name)
GROUP BY column_name
