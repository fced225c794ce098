SELECT feed, order_no, order_confirmed_datetime,
       strftime(order_confirmed_datetime + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S') AS japan_time,
       business_date, window_date, window_date + TIME '18:00:00' AS first_run_time
FROM dated_headers
