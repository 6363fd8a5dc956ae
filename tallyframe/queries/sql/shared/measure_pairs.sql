-- Every record's values x and y for each ordered pair of measures.
SELECT a.district_id, a.collected_at, a.column_name AS column_a, b.column_name AS column_b,
       a.listed < b.listed AS in_order, a.value AS x, b.value AS y
FROM @lenient_measures a JOIN @lenient_measures b USING (record_id)
