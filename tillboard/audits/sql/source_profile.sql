WITH all_rows AS (
    SELECT 'order_header_a' AS table_name, COLUMNS(*)::VARCHAR FROM order_header_a
    UNION ALL BY NAME
    SELECT 'order_header_b' AS table_name, COLUMNS(*)::VARCHAR FROM order_header_b
    UNION ALL BY NAME
    SELECT 'order_detail_a' AS table_name, COLUMNS(*)::VARCHAR FROM order_detail_a
    UNION ALL BY NAME
    SELECT 'order_detail_b' AS table_name, COLUMNS(*)::VARCHAR FROM order_detail_b
    UNION ALL BY NAME
    SELECT 'allocation_a' AS table_name, COLUMNS(*)::VARCHAR FROM allocation_a
    UNION ALL BY NAME
    SELECT 'allocation_b' AS table_name, COLUMNS(*)::VARCHAR FROM allocation_b
    UNION ALL BY NAME
    SELECT 'booking_header' AS table_name, COLUMNS(*)::VARCHAR FROM booking_header
    UNION ALL BY NAME
    SELECT 'booking_detail' AS table_name, COLUMNS(*)::VARCHAR FROM booking_detail
    UNION ALL BY NAME
    SELECT 'stock_header' AS table_name, COLUMNS(*)::VARCHAR FROM stock_header
    UNION ALL BY NAME
    SELECT 'stock_detail' AS table_name, COLUMNS(*)::VARCHAR FROM stock_detail
),
cells AS (
    FROM all_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
),
source_columns AS (
    SELECT table_name, column_name, data_type
    FROM information_schema.columns
    WHERE table_name SIMILAR TO
          '(order_header|order_detail|allocation)_[ab]|(booking|stock)_(header|detail)'
)
SELECT table_name, column_name,
       count(cells.table_name) AS row_count,
       count(cells.table_name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       count(*) FILTER (value = '') AS empty_count,
       (max(length(value)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM source_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
