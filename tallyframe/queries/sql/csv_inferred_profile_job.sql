WITH lines AS (
  SELECT 'sales' AS source, file_id, line_no, line FROM sales_csv_lines
  UNION ALL SELECT 'census', delivery_id, line_no, line FROM census_csv_lines WHERE headed
), split AS (
  SELECT *, [@unquoted FOR f IN regexp_extract_all(
           ',' || if(line_no = 1, ltrim(line, chr(65279)), line), ', *("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
  FROM lines WHERE line <> ''
), headings AS (
  SELECT source, file_id, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
         regexp_replace(unnest(fields), @padding, '', 'g') AS column_name
  FROM split WHERE line_no = 1
), cells AS (
  SELECT h.*, line_no,
         if(fields[column_no] IN ('', 'NA', 'NaN', '?'), NULL, trim(fields[column_no], ' ' || chr(9))) AS v
  FROM headings h LEFT JOIN split s
    ON s.source = h.source AND s.file_id = h.file_id AND line_no <> 1 AND len(fields) <= width
)
SELECT source, file_id, column_no, column_name,
       CASE WHEN count(v) = 0 THEN NULL
            WHEN count(v) = count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '[+-]?[0-9]+'))
            THEN 'bigint'
            WHEN count(v) = count(*) FILTER (isfinite(try_cast(v AS DOUBLE))
                 AND regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double' ELSE 'string' END AS inferred_type,
       count(line_no) AS row_count, count(line_no) - count(v) AS missing_count,
       if(inferred_type <> 'string', avg(try_cast(v AS DOUBLE)), NULL) AS mean
FROM cells GROUP BY source, file_id, column_no, column_name
