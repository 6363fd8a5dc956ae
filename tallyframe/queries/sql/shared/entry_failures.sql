SELECT * FROM (
  SELECT entry_id, entered_at, unnest(['month', 'region', 'amount']) AS field_name,
         unnest([month_rule, region_rule, amount_rule]) AS rule, unnest([month, region, amount]) AS input_value
  FROM @checked_entries
)
WHERE rule IS NOT NULL
