SELECT window_date, feed, order_no, l3_item_code, count(*) AS sku_lines, header_rows,
       units AS booked_quantity,
       sum(units * header_rows)::BIGINT AS reported_quantity,
       (sum(units * header_rows) - any_value(units))::BIGINT AS excess_quantity
FROM sku_lines
JOIN window_header_rows USING (window_date, feed, order_no)
JOIN booked USING (order_no, l3_item_code)
WHERE units <> 0
GROUP BY ALL
HAVING count(*) > 1
