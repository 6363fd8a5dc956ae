WITH unrounded(section, subject, metric, value, scale) AS (
  SELECT 'overview', 'all', unnest(['rows', 'high_percent']), unnest([count(*), 100 * avg(high)]), 10
  FROM @lenient_census
  UNION ALL
  SELECT 'summary', column_name, unnest(['mean', 'std', 'q1', 'median', 'q3']),
         unnest(list_concat([avg(value), stddev_samp(value)], quantile_cont(value, [0.25, 0.5, 0.75]))), 100
  FROM @measure_columns LEFT JOIN @lenient_measures USING (column_name) GROUP BY column_name
  UNION ALL
  SELECT 'correlation', column_a, column_b, r, 1000 FROM @measure_correlations
  UNION ALL
  SELECT 'ttest', column_name, unnest(['t', 'mean_high', 'mean_low', 'p', 'significant']),
         unnest([t_stat, mean_high, mean_low, p, significant::INT]), unnest([100, 10, 10])
  FROM @lenient_welch
  UNION ALL
  (SELECT 'top_education', education, 'high_rate', sum(high) / count(*) AS rate, NULL
   FROM @lenient_census WHERE education IS NOT NULL GROUP BY education ORDER BY rate DESC, education LIMIT 1)
)
SELECT section, subject, metric, coalesce(round_even(value * scale, 0) / scale, value) AS value FROM unrounded
