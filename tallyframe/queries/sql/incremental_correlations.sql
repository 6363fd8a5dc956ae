WITH dated AS (
  SELECT *, strftime(make_timestamp(epoch_us(collected_at)), '%Y-%m') AS month
  FROM @measure_pairs WHERE in_order
)
SELECT through_month, column_a, column_b, count(x + y) AS n, @pearson AS r
FROM (SELECT DISTINCT month AS through_month FROM dated) JOIN dated ON month <= through_month
GROUP BY ALL
