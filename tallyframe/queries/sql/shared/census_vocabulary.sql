-- Each level's position within its column, and whether it is the column's mode.
SELECT column_name, level,
       (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS hot_index,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) = 1 AS is_mode
FROM @census_levels WHERE level IS NOT NULL GROUP BY column_name, level
