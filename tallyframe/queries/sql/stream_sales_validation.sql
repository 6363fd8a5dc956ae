SELECT entry_id, errors IS NULL AS accepted, if(accepted, number, NULL) AS amount, errors FROM @checked_entries
