-- The correlation of x and y, undefined if either is constant where both are present.
CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
     THEN corr(x, y) END
