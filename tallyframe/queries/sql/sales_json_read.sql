SELECT * FROM @json_records
