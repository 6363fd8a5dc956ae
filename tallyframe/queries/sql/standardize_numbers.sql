WITH fitted AS (
  SELECT column_name, avg(value) AS mean, stddev_pop(value) AS deviation FROM @census_numbers GROUP BY ALL
), prepared AS (
  SELECT intake_id, column_name, (value - mean) / if(deviation = 0, 1, deviation) AS value
  FROM @intake_numbers LEFT JOIN fitted USING (column_name)
)
SELECT * FROM @number_columns
