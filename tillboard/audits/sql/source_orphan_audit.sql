WITH keys(table_name, compared, key) AS (
    SELECT 'order_header_' || feed, 'order', order_no FROM headers
    UNION ALL SELECT 'order_detail_' || feed, 'order', order_no FROM details
    UNION ALL SELECT 'booking_header', 'order', order_no FROM booking_header
    UNION ALL SELECT 'order_detail_' || feed, 'line', order_detail_no || ' ' || order_no
        FROM details
    UNION ALL SELECT 'allocation_' || feed, 'line', order_detail_no || ' ' || order_no
        FROM allocations
    UNION ALL SELECT 'allocation_' || feed, 'sku', l3_item_code FROM allocations
    UNION ALL SELECT 'stock_header', 'sku', l3_item_code FROM stock_header
    UNION ALL SELECT 'booking_header', 'booking', booking_header_id::VARCHAR FROM booking_header
    UNION ALL SELECT 'booking_detail', 'booking', booking_header_id::VARCHAR FROM booking_detail
    UNION ALL SELECT 'stock_header', 'stock', stock_id::VARCHAR FROM stock_header
    UNION ALL SELECT 'stock_detail', 'stock', stock_id::VARCHAR FROM stock_detail
),
links(from_table, to_table, compared) AS (
    SELECT DISTINCT replace(from_table, '?', feed), replace(to_table, '?', feed), compared
    FROM (VALUES ('a'), ('b')) AS feeds(feed),
         (VALUES ('order_header_?', 'order_detail_?', 'order'),
                 ('order_detail_?', 'order_header_?', 'order'),
                 ('order_detail_?', 'allocation_?', 'line'),
                 ('allocation_?', 'order_detail_?', 'line'),
                 ('order_header_?', 'booking_header', 'order'),
                 ('allocation_?', 'stock_header', 'sku'),
                 ('booking_header', 'booking_detail', 'booking'),
                 ('booking_detail', 'booking_header', 'booking'),
                 ('stock_header', 'stock_detail', 'stock'),
                 ('stock_detail', 'stock_header', 'stock')) AS kinds(from_table, to_table, compared)
)
SELECT from_table, to_table,
       count(own.table_name) AS row_count,
       count(own.table_name) - count(own.key) AS null_key_rows,
       count(own.key) - count(other.key) AS unmatched_rows
FROM links
LEFT JOIN keys AS own ON own.table_name = from_table AND own.compared = links.compared
LEFT JOIN (SELECT DISTINCT * FROM keys) AS other
       ON other.table_name = to_table AND other.compared = links.compared AND other.key = own.key
GROUP BY ALL
