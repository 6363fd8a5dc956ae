SELECT region, category, count(*) AS sale_count, sum(amount)::BIGINT AS total FROM @json_records GROUP BY ALL
