WITH observations AS (SELECT record_id, 'fnlwgt' AS column_name, fnlwgt AS value FROM census_records),
binned AS (
  SELECT * FROM observations JOIN @decile_bins USING (column_name)
  WHERE value <= upper_edge AND (value > lower_edge OR bin = 0)
)
SELECT record_id, fnlwgt, bin, lower_edge, upper_edge FROM census_records LEFT JOIN binned USING (record_id)
