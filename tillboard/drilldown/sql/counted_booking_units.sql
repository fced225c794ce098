SELECT *, if(stock_type IN (FROM counted_types), booking_quantity, 0) AS counted_units
FROM booking_detail
