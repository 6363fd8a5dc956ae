WITH fitted AS (SELECT column_name, median(value) AS middle FROM @census_numbers GROUP BY ALL),
prepared AS (
  SELECT intake_id, column_name, coalesce(value, middle) AS value
  FROM @intake_numbers LEFT JOIN fitted USING (column_name)
)
SELECT * FROM @number_columns
