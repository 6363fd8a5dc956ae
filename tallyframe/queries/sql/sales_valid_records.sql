SELECT entry_id, month, region, number AS amount, known_category AS category
FROM @checked_entries WHERE errors IS NULL
