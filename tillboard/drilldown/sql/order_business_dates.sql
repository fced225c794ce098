SELECT feed, order_no, order_confirmed_datetime, business_date,
       ((hour(order_confirmed_datetime) + 6) % 24)::INT AS trading_hour
FROM dated_headers
