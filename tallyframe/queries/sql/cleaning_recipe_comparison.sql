SELECT recipe, workclass, count(*) AS row_count, sum(high)::BIGINT AS high_count, avg(high) AS high_rate
FROM (
  SELECT 'strict' AS recipe, workclass, label AS high FROM @labelled_census
  UNION ALL
  SELECT 'lenient', workclass, high FROM @lenient_census
)
GROUP BY ALL
