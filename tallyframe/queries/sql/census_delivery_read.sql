SELECT * EXCLUDE (overlong) FROM @delivery_rows WHERE NOT overlong
