WITH classes AS (
  SELECT model_name, if(class = 1, '>50K', '<=50K') AS entry,
         coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS precision_score,
         coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall_score,
         coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1,
         count(*) FILTER (actual = class) AS support
  FROM (SELECT *, unnest([0, 1]) AS class FROM @decided_audits)
  GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg((actual = predicted)::INT), count(*)
FROM @decided_audits GROUP BY model_name
