SELECT district_id, model_name, count(*) AS case_count, avg((actual = predicted)::INT) AS accuracy, @f1 AS f1
FROM @decided_audits WHERE district_id IS NOT NULL
GROUP BY district_id, model_name
QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY f1 DESC, model_name) = 1
