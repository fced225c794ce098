WITH kept_headers AS (
    SELECT * FROM placed_orders
    WHERE window_date = DATE '2024-01-14'
    QUALIFY row_number() OVER (
        PARTITION BY feed, order_no
        ORDER BY order_confirmed_datetime DESC, region_code NULLS LAST, brand_code NULLS LAST
    ) = 1
),
kept_lines AS (
    SELECT feed, order_no, order_detail_no, business_date, region_code, brand_code,
           max(price) AS price, min(l3_item_code) AS l3_item_code
    FROM kept_headers
    JOIN details USING (feed, order_no)
    LEFT JOIN allocations USING (feed, order_no, order_detail_no)
    GROUP BY ALL
),
booked_once AS (
    SELECT order_no, l3_item_code, sum(booking_quantity) AS units
    FROM (SELECT DISTINCT * FROM booking_header)
    JOIN booking_detail USING (booking_header_id)
    JOIN counted_types USING (stock_type)
    WHERE order_cancel_status IS NULL AND novelty_item_flag = 'N'
    GROUP BY ALL
),
sales AS (
    SELECT business_date, region_code, brand_code, l3_item_code, count(*) AS lines,
           round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS amount,
           coalesce(sum(units) FILTER (nth = 1), 0)::BIGINT AS units
    FROM (SELECT *, row_number() OVER (PARTITION BY feed, order_no, l3_item_code) AS nth
          FROM kept_lines)
    LEFT JOIN booked_once USING (order_no, l3_item_code)
    GROUP BY ALL
)
SELECT sales.*,
       (total_stock - sum(units) OVER (PARTITION BY l3_item_code))::BIGINT AS stock_quantity
FROM sales LEFT JOIN positions USING (l3_item_code)
