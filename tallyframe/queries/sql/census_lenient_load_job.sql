SELECT * EXCLUDE (delivery_id, headed, overlong)
         REPLACE (coalesce(workclass, 'Unknown') AS workclass, coalesce(occupation, 'Unknown') AS occupation),
       coalesce(income = '>50K', false)::INT AS high
FROM @delivery_rows
WHERE headed AND NOT overlong AND native_country IS NOT NULL
