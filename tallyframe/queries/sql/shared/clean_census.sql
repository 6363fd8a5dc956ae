SELECT *, CASE rtrim(income, '.') WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END AS label
FROM (
  SELECT record_id, district_id, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week,
         nullif(regexp_replace(COLUMNS(['workclass', 'education', 'marital_status', 'occupation',
           'relationship', 'race', 'sex', 'native_country', 'income']), @padding, '', 'g'), '?')
  FROM census_records
)
