SELECT * REPLACE (coalesce(workclass, 'Unknown') AS workclass, coalesce(occupation, 'Unknown') AS occupation),
       coalesce(income = '>50K', false)::INT AS high
FROM census_records
WHERE native_country IS NOT NULL
