SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_date, model_name,
       count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
       count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
       avg((actual = predicted)::INT) AS accuracy, @f1 AS f1
FROM (SELECT DISTINCT * FROM @decided_audits) WHERE scored_at IS NOT NULL GROUP BY ALL
