SELECT month, region, count(*) AS sale_count, sum(number) AS total
FROM @checked_lines WHERE errors IS NULL GROUP BY ALL
