SELECT * FROM @clean_census WHERE label IS NOT NULL
