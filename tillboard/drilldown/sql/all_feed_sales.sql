SELECT * EXCLUDE (stock_quantity, updated_datetime) FROM example_report
