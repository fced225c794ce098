WITH runs AS (
    SELECT run_time, feed
    FROM generate_series(TIMESTAMP '2024-01-14 18:00:00', TIMESTAMP '2024-01-17 17:00:00',
                         INTERVAL 1 HOUR) AS hours(run_time),
         (VALUES ('a'), ('b')) AS feeds(feed)
),
known AS (
    SELECT *
    FROM runs JOIN dated_changes USING (feed)
    WHERE loaded_datetime <= run_time
    QUALIFY row_number() OVER (PARTITION BY run_time, feed, order_no ORDER BY change_id DESC) = 1
),
shown AS (
    SELECT run_time, feed, order_no
    FROM known
    WHERE change_type <> 'D' AND active AND window_date = (run_time - INTERVAL 18 HOUR)::DATE
)
SELECT run_time, feed, count(DISTINCT order_no) AS orders, count(details.feed) AS lines,
       round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS amount
FROM runs
LEFT JOIN shown USING (run_time, feed)
LEFT JOIN details USING (feed, order_no)
GROUP BY ALL
