SELECT * FROM @binned_rates
