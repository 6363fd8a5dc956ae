SELECT entry_id, field_name, rule, input_value,
       field_name || CASE rule WHEN 'value_error' THEN ' must not be blank'
                               WHEN 'float_parsing' THEN ' must be a finite decimal number'
                               ELSE ' must be greater than 0' END AS message
FROM @entry_failures
