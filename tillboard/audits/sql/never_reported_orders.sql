WITH missed AS (
    SELECT feed, order_no, min(order_confirmed_datetime) AS order_confirmed_datetime
    FROM dated_headers
    WHERE active AND order_no IS NOT NULL
    GROUP BY ALL
    HAVING bool_and(window_date IS NULL)
)
SELECT feed, order_no, order_confirmed_datetime,
       if(order_confirmed_datetime IS NULL, 'no_time', 'gap') AS reason,
       count(details.feed) AS lines,
       round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS amount
FROM missed LEFT JOIN details USING (feed, order_no)
GROUP BY ALL
