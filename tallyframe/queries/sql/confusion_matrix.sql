WITH cells AS (
  SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
  FROM @decided_audits GROUP BY model_name
)
SELECT model_name, actual, predicted, count(audit_id) AS case_count
FROM cells LEFT JOIN @decided_audits USING (model_name, actual, predicted)
GROUP BY ALL
