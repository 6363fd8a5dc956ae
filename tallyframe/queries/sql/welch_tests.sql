SELECT * FROM @strict_welch
