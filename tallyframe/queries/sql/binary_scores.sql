SELECT model_name, count(*) AS case_count, avg((actual = predicted)::INT) AS accuracy, @f1 AS f1
FROM @decided_audits GROUP BY model_name
