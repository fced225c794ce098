WITH order_windows AS (
    SELECT DISTINCT feed, order_no, window_date FROM dated_headers WHERE window_date IS NOT NULL
),
counts AS (
    SELECT window_date,
           count(*) FILTER (kind = 'header') AS header_rows,
           count(*) FILTER (kind = 'detail') AS detail_rows,
           count(*) FILTER (kind = 'allocation') AS allocation_rows,
           count(*) FILTER (kind = 'booking') AS booking_rows
    FROM (
        SELECT window_date, 'header' AS kind FROM dated_headers
        UNION ALL
        SELECT window_date, 'detail' FROM details LEFT JOIN order_windows USING (feed, order_no)
        UNION ALL
        SELECT window_date, 'allocation'
        FROM allocations LEFT JOIN order_windows USING (feed, order_no)
        UNION ALL
        SELECT window_date, 'booking'
        FROM booking_rows
        LEFT JOIN (SELECT DISTINCT order_no, window_date FROM order_windows) USING (order_no)
    )
    GROUP BY ALL
)
SELECT counts.*, count(feed) AS report_rows,
       coalesce(sum(item_price), 0)::DECIMAL(27, 2) AS item_price,
       coalesce(sum(item_quantity), 0)::BIGINT AS item_quantity
FROM counts LEFT JOIN window_reports USING (window_date)
GROUP BY ALL
