SELECT region, category, count(*) AS sale_count, sum(amount)::BIGINT AS total,
       row_number() OVER (ORDER BY total DESC NULLS LAST, region NULLS LAST, category NULLS LAST) AS place
FROM sales_records GROUP BY region, category
