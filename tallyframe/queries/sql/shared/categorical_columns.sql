-- In the order that breaks ties in a ranking.
SELECT unnest(['relationship', 'marital_status', 'education', 'occupation', 'sex', 'workclass', 'race',
               'native_country']) AS column_name,
       unnest(range(8)) AS listed
