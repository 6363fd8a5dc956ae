-- `prepared` (intake_id, column_name, value) with one column per number again.
SELECT * FROM prepared PIVOT (any_value(value) FOR column_name IN (
  'age', 'fnlwgt', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week'))
