WITH vocabulary AS @census_vocabulary,
scalings AS (
  SELECT column_name, middle, avg(coalesce(value, middle)) AS mean, stddev_pop(coalesce(value, middle)) AS deviation
  FROM (SELECT *, median(value) OVER (PARTITION BY column_name) AS middle FROM @census_numbers)
  WHERE middle IS NOT NULL GROUP BY ALL
), positions AS (
  SELECT column_name, level, row_number() OVER (
    ORDER BY level IS NULL, list_position(@standard_names, replace(column_name, '_', '-')), level
  )::INT - 1 AS feature_index
  FROM (SELECT column_name, level FROM vocabulary UNION ALL SELECT column_name, NULL FROM scalings)
), filled AS (
  SELECT intake_id, column_name, coalesce(own.level, vocabulary.level) AS level
  FROM @intake_levels own JOIN vocabulary USING (column_name) WHERE is_mode
)
SELECT intake_id, feature_index, 1::DOUBLE AS value FROM filled JOIN positions USING (column_name, level)
UNION ALL
SELECT intake_id, feature_index, (coalesce(value, middle) - mean) / if(deviation = 0, 1, deviation)
FROM @intake_numbers JOIN scalings USING (column_name) JOIN positions USING (column_name)
