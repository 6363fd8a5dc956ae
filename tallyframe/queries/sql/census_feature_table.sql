SELECT record_id, workclass, education, marital_status, occupation, relationship, race, sex, native_country,
       age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week, label
FROM @labelled_census
