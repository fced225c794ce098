WITH keyed(table_name, order_no, key_id, whole_row) AS (
    SELECT 'order_header_' || feed, order_no, NULL::BIGINT, headers::VARCHAR
    FROM headers WHERE order_no IS NOT NULL
    UNION ALL
    SELECT 'order_detail_' || feed, order_no, order_detail_no, details::VARCHAR
    FROM details WHERE order_no IS NOT NULL AND order_detail_no IS NOT NULL
    UNION ALL
    SELECT 'allocation_' || feed, order_no, order_detail_no, allocations::VARCHAR
    FROM allocations WHERE order_no IS NOT NULL AND order_detail_no IS NOT NULL
    UNION ALL
    SELECT 'booking_header', NULL, booking_header_id, booking_header::VARCHAR
    FROM booking_header WHERE booking_header_id IS NOT NULL
    UNION ALL
    SELECT 'stock_header', NULL, stock_id, stock_header::VARCHAR
    FROM stock_header WHERE stock_id IS NOT NULL
)
SELECT table_name, order_no, key_id, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
