WITH named AS (
  SELECT line_id, delivery_id, headed, len(fields) > len(header) AS overlong,
         [fields[list_position([replace(h, '_', '-') FOR h IN header], name)] FOR name IN @standard_names] AS raw
  FROM @census_fields JOIN @deliveries USING (delivery_id, headed)
  WHERE line <> '' AND NOT (headed AND line_no = 1)
), typed AS (
  SELECT *, [if(f IN ('', 'NA', '?'), NULL, f) FOR f IN raw] AS t,
         [try_cast(regexp_extract(f, '^[+-]?[0-9]+\s*$') AS BIGINT) FOR f IN raw] AS n
  FROM named
)
SELECT line_id, delivery_id, headed, n[1] AS age, t[2] AS workclass, n[3] AS fnlwgt, t[4] AS education,
       n[5] AS education_num, t[6] AS marital_status, t[7] AS occupation, t[8] AS relationship,
       t[9] AS race, t[10] AS sex, n[11] AS capital_gain, n[12] AS capital_loss, n[13] AS hours_per_week,
       t[14] AS native_country, t[15] AS income, overlong
FROM typed
