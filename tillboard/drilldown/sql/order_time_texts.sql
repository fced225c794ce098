SELECT feed, order_no, order_confirmed_datetime,
       strftime(order_confirmed_datetime, '%Y-%m-%d %H:%M:%S') AS time_text
FROM headers
