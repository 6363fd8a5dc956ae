WITH cells AS (
  SELECT occupation, native_country, count(*) AS observed
  FROM @clean_census WHERE occupation IS NOT NULL AND native_country IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT * FROM (SELECT DISTINCT occupation FROM cells), (SELECT DISTINCT native_country FROM cells)
)
SELECT occupation, native_country, coalesce(observed, 0) AS row_count
FROM grid LEFT JOIN cells USING (occupation, native_country)
