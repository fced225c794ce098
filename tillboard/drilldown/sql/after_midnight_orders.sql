SELECT feed, order_no, order_confirmed_datetime,
       order_confirmed_datetime + INTERVAL 9 HOUR AS local_time
FROM dated_headers
WHERE business_date < local_time::DATE
