SELECT row_number() OVER (ORDER BY income NULLS LAST) AS place, income, count(*) AS row_count
FROM (SELECT rtrim(income, '.') AS income FROM @clean_census WHERE label IS NULL)
GROUP BY income
