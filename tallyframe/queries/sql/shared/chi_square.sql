-- Pearson's statistic, cell by cell, for each table_id of `observations` (table_id, a, b).
WITH cells AS (
  SELECT table_id, a, b, count(*) AS observed
  FROM observations WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
), side_a AS (
  SELECT table_id, a, sum(observed)::DOUBLE AS total_a, count(*) OVER (PARTITION BY table_id) AS r,
         sum(total_a) OVER (PARTITION BY table_id) AS total
  FROM cells GROUP BY table_id, a
), side_b AS (
  SELECT table_id, b, sum(observed)::DOUBLE AS total_b, count(*) OVER (PARTITION BY table_id) AS c
  FROM cells GROUP BY table_id, b
), grid AS (
  SELECT table_id, r, c, total, total_a * total_b / total AS expected,
         greatest(abs(coalesce(observed, 0) - expected) - if(r = 2 AND c = 2, 0.5, 0), 0) AS distance
  FROM side_a JOIN side_b USING (table_id) LEFT JOIN cells USING (table_id, a, b)
)
SELECT table_id, coalesce(max(total), 0)::BIGINT AS n,
       coalesce(max(r), 0) AS levels_a, coalesce(max(c), 0) AS levels_b,
       fsum(distance * distance / expected) AS chi2,
       CASE WHEN least(levels_a, levels_b) > 1 THEN sqrt(chi2 / n / (least(levels_a, levels_b) - 1)) END AS v
FROM (SELECT DISTINCT table_id FROM observations) LEFT JOIN grid USING (table_id)
GROUP BY table_id
