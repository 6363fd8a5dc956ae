SELECT upload_id, record_no::INT AS record_no, item ->> 'region' AS region, item ->> 'category' AS category,
       if(json_type(item, 'amount') IN ('BIGINT', 'UBIGINT'), try_cast(item ->> 'amount' AS BIGINT), NULL)
       AS amount,
       item ->> 'month' AS month
FROM (SELECT upload_id, unnest(objects) AS item, generate_subscripts(objects, 1) AS record_no FROM @json_uploads)
