SELECT * EXCLUDE (window_date, stock_quantity)
FROM window_reports
WHERE window_date = DATE '2024-01-14'
