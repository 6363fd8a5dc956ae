SELECT record_id, fnlwgt FROM @clean_census WHERE label = 1 AND fnlwgt IS NOT NULL
