WITH people AS @lenient_census SELECT * FROM @numbers JOIN @measure_columns USING (column_name)
