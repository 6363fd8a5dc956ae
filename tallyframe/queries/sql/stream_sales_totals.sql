SELECT month, region, category, count(*) AS sale_count, sum(amount)::BIGINT AS total
FROM (SELECT DISTINCT * FROM sales_records) GROUP BY ALL
