-- The categorical columns of `people`, one level per row.
SELECT * FROM people UNPIVOT INCLUDE NULLS (
  level FOR column_name IN (
    workclass, education, marital_status, occupation, relationship, race, sex, native_country))
