-- The objects in each upload; null if it is not a JSON array of objects.
WITH documents AS (
  SELECT upload_id, try_cast(regexp_replace(content, '^\x{FEFF}?(\s*\w+\s*=\s*)?', '') AS JSON) AS document
  FROM sales_json_files
), arrays AS (
  SELECT upload_id, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), NULL) AS items
  FROM documents
)
SELECT upload_id, if(len([1 FOR item IN items IF json_type(item) <> 'OBJECT']) = 0, items, NULL) AS objects
FROM arrays
