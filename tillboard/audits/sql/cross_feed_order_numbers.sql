WITH numbers AS (
    SELECT order_no, count(*) FILTER (feed = 'a') AS rows_a, count(*) FILTER (feed = 'b') AS rows_b
    FROM headers
    WHERE order_no IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       EXISTS (
           FROM placed_orders AS a JOIN placed_orders AS b USING (order_no, window_date)
           WHERE a.order_no = numbers.order_no AND a.feed = 'a' AND b.feed = 'b'
       ) AS same_window,
       (SELECT coalesce(sum(units), 0)::BIGINT FROM booked WHERE order_no = numbers.order_no)
           AS booked_units
FROM numbers
WHERE rows_a > 0 AND rows_b > 0
