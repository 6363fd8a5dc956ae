SELECT file_id, row_no, errors IS NULL AS accepted, if(accepted, month, NULL) AS month,
       if(accepted, region, NULL) AS region, if(accepted, number, NULL) AS amount,
       if(accepted, known_category, NULL) AS category, errors
FROM @checked_lines
