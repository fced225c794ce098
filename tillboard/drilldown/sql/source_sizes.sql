WITH sizes(table_name, row_count, complete_rows) AS (
    SELECT 'order_header_a', (SELECT count(*) FROM order_header_a), count(*)
    FROM order_header_a WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'order_header_b', (SELECT count(*) FROM order_header_b), count(*)
    FROM order_header_b WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'order_detail_a', (SELECT count(*) FROM order_detail_a), count(*)
    FROM order_detail_a WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'order_detail_b', (SELECT count(*) FROM order_detail_b), count(*)
    FROM order_detail_b WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'allocation_a', (SELECT count(*) FROM allocation_a), count(*)
    FROM allocation_a WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'allocation_b', (SELECT count(*) FROM allocation_b), count(*)
    FROM allocation_b WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'booking_header', (SELECT count(*) FROM booking_header), count(*)
    FROM booking_header WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'booking_detail', (SELECT count(*) FROM booking_detail), count(*)
    FROM booking_detail WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'stock_header', (SELECT count(*) FROM stock_header), count(*)
    FROM stock_header WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'stock_detail', (SELECT count(*) FROM stock_detail), count(*)
    FROM stock_detail WHERE COLUMNS(*) IS NOT NULL
)
SELECT table_name, row_count, row_count - complete_rows AS rows_with_null FROM sizes
