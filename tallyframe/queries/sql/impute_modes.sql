WITH filled AS (
  SELECT intake_id, column_name, coalesce(own.level, modes.level) AS level
  FROM @intake_levels own LEFT JOIN (SELECT * FROM @census_vocabulary WHERE is_mode) modes USING (column_name)
)
SELECT * FROM filled PIVOT (any_value(level) FOR column_name IN (
  'workclass', 'education', 'marital_status', 'occupation', 'relationship', 'race', 'sex', 'native_country'))
