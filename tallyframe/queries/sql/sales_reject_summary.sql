WITH days AS (
  SELECT make_timestamp(epoch_us(entered_at))::DATE AS day, count(*) AS entries FROM sales_entries GROUP BY ALL
), failures AS (
  SELECT make_timestamp(epoch_us(entered_at))::DATE AS entry_date, field_name, rule, count(*) AS failure_count
  FROM @entry_failures GROUP BY ALL
)
SELECT failures.*, failure_count / entries AS failure_rate
FROM failures JOIN days ON entry_date IS NOT DISTINCT FROM day
