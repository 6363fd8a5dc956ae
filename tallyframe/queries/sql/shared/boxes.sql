SELECT box, count(*) AS value_count, q1, median, q3,
       least(q1, min(value) FILTER (value >= lower_fence)) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= upper_fence)) AS whisker_high,
       count(*) FILTER (value < lower_fence OR value > upper_fence) AS outlier_count
FROM @fenced GROUP BY box, q1, median, q3
