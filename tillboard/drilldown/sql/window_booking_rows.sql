SELECT feed, booking_header_id, order_no, l3_item_code, stock_type, booking_quantity
FROM placed_orders JOIN booking_rows USING (order_no)
WHERE live AND window_date = DATE '2024-01-14'
