SELECT feed, order_confirmed_datetime::DATE AS order_date, count(*) AS header_rows,
       count(*) FILTER (active) AS active_rows, count(DISTINCT order_no) AS orders,
       min(order_confirmed_datetime) AS first_time, max(order_confirmed_datetime) AS last_time
FROM dated_headers
GROUP BY ALL
