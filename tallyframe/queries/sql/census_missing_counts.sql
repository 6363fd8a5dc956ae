SELECT column_name, missing_count
FROM (
  UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (record_id, district_id, label))) FROM @clean_census)
  ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
WHERE missing_count > 0
