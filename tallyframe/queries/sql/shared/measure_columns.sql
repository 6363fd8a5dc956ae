SELECT unnest(['age', 'education_num', 'hours_per_week', 'capital_gain', 'capital_loss']) AS column_name,
       unnest(range(5)) AS listed
