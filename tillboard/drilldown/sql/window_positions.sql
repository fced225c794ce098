SELECT feed, order_no, order_confirmed_datetime,
       TIMESTAMP '2024-01-14 17:00:00' AS window_start,
       TIMESTAMP '2024-01-15 16:59:59' AS window_end,
       CASE WHEN window_date = DATE '2024-01-14' THEN 'inside'
            WHEN order_confirmed_datetime < window_start THEN 'before'
            WHEN order_confirmed_datetime IS NOT NULL THEN 'after'
       END AS position
FROM dated_headers
