SELECT * EXCLUDE (window_date, stock_quantity, total_stock)
FROM window_reports LEFT JOIN positions USING (l3_item_code)
WHERE window_date = DATE '2024-01-14'
