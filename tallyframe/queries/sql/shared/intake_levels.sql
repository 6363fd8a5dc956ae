WITH people AS @clean_intake SELECT * FROM @levels
