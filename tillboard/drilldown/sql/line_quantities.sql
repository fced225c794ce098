WITH quantities AS (
    SELECT window_date, feed, order_no, l3_item_code,
           sum(if(counted, booking_quantity, 0))::BIGINT AS item_quantity
    FROM placed_orders JOIN booking_rows USING (order_no)
    WHERE live
    GROUP BY ALL
)
SELECT feed, order_no, order_detail_no, l3_item_code, price, item_quantity
FROM sku_lines LEFT JOIN quantities USING (window_date, feed, order_no, l3_item_code)
WHERE window_date = DATE '2024-01-14'
