WITH labels AS (
  SELECT delivery_id, rtrim(nullif(regexp_replace(income, @padding, '', 'g'), '?'), '.') AS label
  FROM @delivery_rows
), findings AS (
  SELECT delivery_id, 1 AS precedence, 'long_line' AS status, line_no::VARCHAR AS detail
  FROM @delivery_rows JOIN census_csv_lines USING (delivery_id, line_id) WHERE overlong
  UNION
  SELECT delivery_id, 2, 'missing_columns', unnest(lacking) FROM @deliveries
  UNION
  SELECT delivery_id, 3, 'bad_labels', label
  FROM labels WHERE label IS NULL OR label NOT IN ('>50K', '<=50K')
)
SELECT delivery_id, status, detail
FROM findings QUALIFY precedence = min(precedence) OVER (PARTITION BY delivery_id)
