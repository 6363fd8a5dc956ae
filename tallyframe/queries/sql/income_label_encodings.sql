SELECT record_id, label AS strict_label, coalesce(stored.income = '>50K', false)::INT AS lenient_flag
FROM census_records stored JOIN @clean_census USING (record_id)
