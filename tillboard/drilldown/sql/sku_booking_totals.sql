SELECT l3_item_code, sum(booking_quantity)::BIGINT AS units,
       sum(if(stock_type IN (FROM counted_types), booking_quantity, 0))::BIGINT AS counted_units
FROM booking_detail
GROUP BY l3_item_code
