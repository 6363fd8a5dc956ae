-- The bins of each column of `observations` (column_name, value), with edges from whole numbers.
WITH sorted AS (
  SELECT column_name, list(value ORDER BY value) AS items, count(*) - 1 AS last
  FROM observations WHERE value IS NOT NULL GROUP BY column_name
), edges AS (
  SELECT DISTINCT column_name, unnest([
    (items[last * i // 10 + 1] * (10 - last * i % 10)
     + coalesce(items[last * i // 10 + 2], 0) * (last * i % 10)) / 10 FOR i IN range(11)]) AS edge
  FROM sorted
)
SELECT column_name, (row_number() OVER rising - 1)::INT AS bin,
       edge AS lower_edge, lead(edge) OVER rising AS upper_edge
FROM edges WINDOW rising AS (PARTITION BY column_name ORDER BY edge)
QUALIFY upper_edge IS NOT NULL
