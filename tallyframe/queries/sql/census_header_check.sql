SELECT delivery_id, len(lacking) = 0 AS conforms, coalesce(array_to_string(lacking, ','), '') AS missing_names
FROM @deliveries WHERE headed
