SELECT month, region, known_category AS category, count(*) AS sale_count, sum(number) AS total
FROM @checked_entries WHERE errors IS NULL GROUP BY ALL
