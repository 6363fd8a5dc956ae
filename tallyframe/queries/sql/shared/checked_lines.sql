WITH entries AS (
  SELECT file_id, line_no - 1 AS row_no,
         fields[1] AS month, fields[2] AS region, fields[3] AS amount, fields[4] AS category
  FROM (
    SELECT *, [@unquoted FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM sales_csv_lines WHERE line_no <> 1
  )
)
SELECT * FROM @checked_sales
