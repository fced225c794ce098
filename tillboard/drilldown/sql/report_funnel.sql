WITH staged(feed, stage) AS (
    SELECT feed, 'headers' FROM headers
    UNION ALL SELECT feed, 'active_orders' FROM placed_orders WHERE window_date = DATE '2024-01-14'
    UNION ALL SELECT feed, 'sold_lines' FROM sold_lines WHERE window_date = DATE '2024-01-14'
    UNION ALL SELECT feed, 'sku_lines' FROM sku_lines WHERE window_date = DATE '2024-01-14'
    UNION ALL SELECT feed, 'report_rows' FROM window_reports WHERE window_date = DATE '2024-01-14'
)
SELECT feed, stage, count(*) AS row_count FROM staged GROUP BY ALL
