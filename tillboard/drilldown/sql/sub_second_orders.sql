SELECT feed, order_no, order_confirmed_datetime,
       strftime(order_confirmed_datetime, '%Y-%m-%d %H:%M:%S') AS time_text,
       date_trunc('second', order_confirmed_datetime) AS whole_second
FROM headers
WHERE microsecond(order_confirmed_datetime) % 1000000 <> 0
