WITH people AS @clean_census SELECT * FROM @levels
