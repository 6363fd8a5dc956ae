-- The fields of each line of the file that is read for a delivery.
SELECT *, [@unquoted FOR f IN regexp_extract_all(
         ',' || if(headed AND line_no = 1, ltrim(line, chr(65279)), line), ', *("(?:[^"]|"")*"|[^,]*)', 1)]
       AS fields
FROM census_csv_lines
QUALIFY headed = bool_or(headed) OVER (PARTITION BY delivery_id)
