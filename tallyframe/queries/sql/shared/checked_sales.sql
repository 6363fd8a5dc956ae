-- `entries` with their parsed number, their non-blank category and the rule that each field fails.
WITH trimmed AS (
  SELECT *, regexp_replace(amount, @padding, '', 'g') AS digits FROM entries
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END AS number
  FROM trimmed
)
SELECT *, if(regexp_replace(category, @padding, '', 'g') <> '', category, NULL) AS known_category,
       if(regexp_replace(month, @padding, '', 'g') <> '', NULL, 'value_error') AS month_rule,
       if(regexp_replace(region, @padding, '', 'g') <> '', NULL, 'value_error') AS region_rule,
       CASE WHEN number IS NULL THEN 'float_parsing' WHEN number <= 0 THEN 'greater_than' END AS amount_rule,
       nullif(concat_ws(';', 'month:' || month_rule, 'region:' || region_rule, 'amount:' || amount_rule), '')
       AS errors
FROM parsed
