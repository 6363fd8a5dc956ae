-- The numeric columns of `people`, one value per row.
SELECT * FROM people UNPIVOT INCLUDE NULLS (
  value FOR column_name IN (age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week))
