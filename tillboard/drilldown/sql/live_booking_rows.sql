SELECT booking_header_id, order_no, l3_item_code, stock_type, booking_quantity
FROM booking_rows
WHERE live
