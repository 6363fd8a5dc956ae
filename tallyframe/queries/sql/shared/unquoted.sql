-- The text of the CSV field f.
CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
