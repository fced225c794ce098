SELECT feed, order_no, order_confirmed_datetime,
       order_confirmed_datetime - INTERVAL 1 DAY AS earlier_time,
       order_confirmed_datetime + INTERVAL 1 DAY AS later_time
FROM headers
