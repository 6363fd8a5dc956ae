SELECT bin, row_count, mean_value AS mean_weight, high_percent, trend_percent,
       (SELECT 100 * avg(label) FROM @clean_census) AS overall_percent,
       mean_low, mean_high, -t_stat AS t_stat, welch.p AS t_p, significant, r, biserial.p AS r_p
FROM @binned_rates
JOIN @strict_welch welch USING (column_name)
JOIN @point_biserial biserial USING (column_name)
WHERE column_name = 'fnlwgt'
