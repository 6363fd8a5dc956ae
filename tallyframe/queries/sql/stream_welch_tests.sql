SELECT * FROM @lenient_welch
