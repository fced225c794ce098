-- The terms in which the cross-check SQL of every named query is written.
-- Nothing is tallied here: repeated rows stay repeated, and multiply in joins.
WITH
headers AS (
    SELECT 'a' AS feed, * FROM order_header_a UNION ALL SELECT 'b', * FROM order_header_b
),
details AS (
    SELECT * RENAME (applied_detail_retail_price_tax_excluded AS price),
           format('{}-{}-{}-{}', l1_item_code, display_color_code, display_size_code,
                  display_pattern_length_code) AS item_code
    FROM (SELECT 'a' AS feed, * FROM order_detail_a UNION ALL SELECT 'b', * FROM order_detail_b)
),
allocations AS (
    SELECT 'a' AS feed, * FROM allocation_a UNION ALL SELECT 'b', * FROM allocation_b
),
-- Order statuses that count as a sale.
active_statuses(status) AS (
    VALUES ('ORDER_ACCEPTANCE'), ('SHIPMENT_PENDING'), ('ORDER_CONFIRMATION'),
           ('SHIPMENT_ORDER_WAIT'), ('SHIPMENT_ORDERED'), ('SHIPMENT_CONFIRMED'),
           ('DELIVERY_COMPLETE')
),
-- Stock types whose bookings count.
counted_types(stock_type) AS (
    VALUES ('CONFIRMED_STOCK'), ('STOCK_IN_TRANSIT'), ('PRE_ORDER_STOCK')
),
-- The combinations of stock type and status that can be sold.
bucket_rules(stock_type, stock_status, bucket) AS (
    VALUES ('CONFIRMED_STOCK', 'AVAILABLE_STOCK', 'real'),
           ('CONFIRMED_STOCK', 'LAYAWAY_STOCK', 'real'),
           ('STOCK_IN_TRANSIT', 'AVAILABLE_STOCK', 'backordered'),
           ('PRE_ORDER_STOCK', 'AVAILABLE_STOCK', 'backordered')
),
-- Header rows and logged changes, placed on the calendar.
dated AS (
    SELECT *,
           coalesce(order_status IN (FROM active_statuses), false) AS active,
           order_confirmed_datetime::DATE + (hour(order_confirmed_datetime) >= 18)::INT
               AS business_date,
           CASE WHEN order_confirmed_datetime::TIME >= TIME '17:00:00'
                    THEN order_confirmed_datetime::DATE
                WHEN order_confirmed_datetime::TIME <= TIME '16:59:59'
                    THEN order_confirmed_datetime::DATE - 1
           END AS window_date
    FROM (FROM headers UNION ALL BY NAME FROM order_change)
),
dated_headers AS (
    SELECT * EXCLUDE (change_id, change_type, changed_datetime, loaded_datetime)
    FROM dated
    WHERE change_id IS NULL
),
dated_changes AS (
    SELECT DISTINCT * FROM dated WHERE change_id IS NOT NULL
),
last_changes AS (
    FROM dated_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY feed, order_no)
),
placed_orders AS (
    SELECT * REPLACE (upper(region_code) AS region_code, upper(brand_code) AS brand_code)
    FROM dated_headers
    WHERE active AND order_confirmed_datetime IS NOT NULL
),
sold_lines AS (
    SELECT * FROM placed_orders JOIN details USING (feed, order_no)
),
paid_lines AS (
    SELECT * FROM sold_lines WHERE l1_item_code IS NOT NULL AND price > 0
),
sku_lines AS (
    SELECT * FROM sold_lines LEFT JOIN allocations USING (feed, order_no, order_detail_no)
),
basket_styles AS (
    SELECT DISTINCT feed, order_no, l1_item_code AS style
    FROM sold_lines
    WHERE l1_item_code IS NOT NULL
),
booking_rows AS (
    SELECT *,
           coalesce(novelty_item_flag = 'N' AND order_cancel_status IS NULL, false) AS live,
           coalesce(stock_type IN (FROM counted_types), false) AS counted
    FROM booking_header JOIN booking_detail USING (booking_header_id)
),
booked AS (
    SELECT order_no, l3_item_code, coalesce(sum(booking_quantity), 0)::BIGINT AS units
    FROM booking_rows
    WHERE live AND counted
    GROUP BY ALL
),
first_order_times AS (
    SELECT DISTINCT ON (order_no) order_no, order_confirmed_datetime, business_date, window_date
    FROM placed_orders
    ORDER BY order_no, order_confirmed_datetime
),
demand_entries AS (
    SELECT * FROM booked JOIN first_order_times USING (order_no)
    WHERE l3_item_code IS NOT NULL AND units > 0
),
stock_rows AS (
    SELECT * REPLACE (coalesce(bucket, 'neither') AS bucket)
    FROM stock_header
    JOIN stock_detail USING (stock_id)
    LEFT JOIN bucket_rules USING (stock_type, stock_status)
),
positions AS (
    SELECT *, real_stock_qty + backordered_stock_qty AS total_stock
    FROM (
        SELECT l3_item_code,
               coalesce(sum(quantity) FILTER (bucket = 'real'), 0)::BIGINT AS real_stock_qty,
               coalesce(sum(quantity) FILTER (bucket = 'backordered'), 0)::BIGINT
                   AS backordered_stock_qty
        FROM stock_rows
        GROUP BY ALL
    )
),
movements AS (
    SELECT DISTINCT *, (moved_datetime + INTERVAL 6 HOUR)::DATE AS business_date
    FROM stock_movement
    WHERE l3_item_code IS NOT NULL AND quantity IS NOT NULL
),
window_header_rows AS (
    SELECT window_date, feed, order_no, count(*) AS header_rows FROM placed_orders GROUP BY ALL
),
-- The report of every window, with its window date and feed.
window_reports AS (
    SELECT items.*, total_stock - item_quantity AS stock_quantity
    FROM (
        SELECT window_date, feed, business_date, region_code, brand_code, g_department_code,
               item_code, l3_item_code, item_name,
               round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS item_price,
               coalesce(sum(units * header_rows), 0)::BIGINT AS item_quantity
        FROM sku_lines
        JOIN window_header_rows USING (window_date, feed, order_no)
        LEFT JOIN booked USING (order_no, l3_item_code)
        GROUP BY ALL
    ) AS items
    LEFT JOIN positions USING (l3_item_code)
),
example_report AS (
    SELECT * EXCLUDE (window_date, feed), TIMESTAMP '2024-01-15 12:00:00' AS updated_datetime
    FROM window_reports
    WHERE window_date = DATE '2024-01-14'
)
