SELECT upload_id, if(objects IS NULL, 'unreadable', 'loaded') AS status,
       count(record_no) AS record_count, sum(amount)::BIGINT AS total
FROM @json_uploads LEFT JOIN @json_records USING (upload_id)
GROUP BY ALL
