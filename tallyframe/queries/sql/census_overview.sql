SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE census_records)) AS column_count,
       count(label) AS labelled_count, 100 * avg(label) AS high_percent
FROM @clean_census
