WITH people AS @lenient_census SELECT * FROM @levels
