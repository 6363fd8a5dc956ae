SELECT record_id, workclass, education, marital_status, occupation, relationship, race, sex, native_country, income
FROM @clean_census
