SELECT business_date,
       sum(if(live AND stock_type = 'CONFIRMED_STOCK', units, 0))::BIGINT AS confirmed_units,
       sum(if(live AND stock_type = 'STOCK_IN_TRANSIT', units, 0))::BIGINT AS in_transit_units,
       sum(if(live AND stock_type = 'PRE_ORDER_STOCK', units, 0))::BIGINT AS pre_order_units,
       sum(if(live AND NOT counted, units, 0))::BIGINT AS other_units,
       sum(if(NOT live AND order_cancel_status IS NULL, units, 0))::BIGINT AS novelty_units,
       sum(if(order_cancel_status IS NOT NULL, units, 0))::BIGINT AS cancelled_units
FROM (SELECT *, coalesce(booking_quantity, 0) AS units FROM booking_rows)
JOIN first_order_times USING (order_no)
GROUP BY ALL
