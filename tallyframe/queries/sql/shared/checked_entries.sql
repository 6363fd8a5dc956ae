WITH entries AS (SELECT * FROM sales_entries) SELECT * FROM @checked_sales
