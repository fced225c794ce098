SELECT l3_item_code, count(DISTINCT (feed, order_no)) AS orders,
       sum(if(counted, booking_quantity, 0))::BIGINT AS item_quantity
FROM placed_orders JOIN booking_rows USING (order_no)
WHERE live AND window_date = DATE '2024-01-14'
GROUP BY ALL
