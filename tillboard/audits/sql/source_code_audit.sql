WITH codes(table_name, column_name, code_value, listed) AS (
    SELECT 'order_header_' || feed, 'order_status', order_status,
           (SELECT list(status) FROM active_statuses)
    FROM headers
    UNION ALL
    SELECT 'booking_detail', 'stock_type', stock_type, (SELECT list(stock_type) FROM counted_types)
    FROM booking_detail
    UNION ALL
    SELECT 'stock_header', 'stock_type', stock_type, (SELECT list(stock_type) FROM counted_types)
    FROM stock_header
    UNION ALL
    SELECT 'booking_detail', 'novelty_item_flag', novelty_item_flag, ['N'] FROM booking_detail
    UNION ALL
    SELECT 'stock_detail', 'stock_status', stock_status, ['AVAILABLE_STOCK', 'LAYAWAY_STOCK']
    FROM stock_detail
)
SELECT table_name, column_name, code_value, count(*) AS row_count,
       CASE WHEN list_contains(listed, code_value) THEN 'listed'
            WHEN list_contains(listed, upper(trim(code_value, ' '))) THEN 'near_miss'
            WHEN code_value IS NULL THEN 'missing'
            ELSE 'other'
       END AS verdict
FROM codes
GROUP BY ALL
