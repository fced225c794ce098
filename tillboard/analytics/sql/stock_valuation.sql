WITH last_sales AS (
    SELECT * FROM sku_lines
    WHERE price > 0 AND order_confirmed_datetime <= TIMESTAMP '2024-01-15 12:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY l3_item_code ORDER BY order_confirmed_datetime DESC, price
    ) = 1
)
SELECT l3_item_code, real_stock_qty, order_confirmed_datetime AS last_sold, price AS unit_price,
       round(real_stock_qty * price::DECIMAL(38, 4), 2)::DECIMAL(27, 2) AS stock_value,
       (DATE '2024-01-15' - business_date)::INT AS idle_days
FROM positions LEFT JOIN last_sales USING (l3_item_code)
WHERE l3_item_code IS NOT NULL AND real_stock_qty > 0
