SELECT intake_id, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week,
       nullif(regexp_replace(COLUMNS(['workclass', 'education', 'marital_status', 'occupation',
         'relationship', 'race', 'sex', 'native_country']), @padding, '', 'g'), '?')
FROM census_intake
