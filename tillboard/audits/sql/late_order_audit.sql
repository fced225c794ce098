WITH first_inserts AS (
    SELECT DISTINCT ON (feed, order_no) feed, order_no, active, window_date
    FROM dated_changes
    WHERE change_type = 'I'
    ORDER BY feed, order_no, change_id
),
first_loads AS (
    SELECT feed, order_no, min(loaded_datetime) AS first_loaded FROM order_change GROUP BY ALL
)
SELECT feed, order_no, window_date, first_loaded, count(details.feed) AS lines,
       round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS amount
FROM first_inserts
JOIN first_loads USING (feed, order_no)
LEFT JOIN details USING (feed, order_no)
WHERE active AND first_loaded >= window_date + INTERVAL 42 HOUR
GROUP BY ALL
