WITH standing AS (
    FROM booking_rows WHERE order_cancel_status IS NULL
),
one_sided AS (
    SELECT order_no, l3_item_code, 'not_booked' AS issue
    FROM allocations ANTI JOIN standing USING (order_no, l3_item_code)
    UNION ALL
    SELECT order_no, l3_item_code, 'not_allocated'
    FROM standing ANTI JOIN allocations USING (order_no, l3_item_code)
)
SELECT *, count(*) AS row_count
FROM one_sided
WHERE l3_item_code IS NOT NULL AND order_no IN (SELECT order_no FROM dated_headers WHERE active)
GROUP BY ALL
