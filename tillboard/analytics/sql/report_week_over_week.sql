WITH totals AS (
    SELECT window_date,
           {region_code: region_code, brand_code: brand_code, sku: l3_item_code} AS key,
           sum(item_price) AS price, sum(item_quantity) AS quantity
    FROM window_reports
    GROUP BY ALL
)
SELECT key.region_code, key.brand_code, key.sku AS l3_item_code,
       CASE WHEN earlier.price IS NULL THEN 'new'
            WHEN later.price IS NULL THEN 'gone'
            ELSE 'both'
       END AS presence,
       coalesce(later.price, 0)::DECIMAL(27, 2) AS item_price,
       coalesce(earlier.price, 0)::DECIMAL(27, 2) AS prior_price,
       coalesce(later.quantity, 0)::BIGINT AS item_quantity,
       coalesce(earlier.quantity, 0)::BIGINT AS prior_quantity,
       CASE WHEN prior_price > 0 THEN (item_price - prior_price)::DOUBLE / prior_price::DOUBLE END
           AS price_growth
FROM (FROM totals WHERE window_date = DATE '2024-01-14') AS later
FULL JOIN (FROM totals WHERE window_date = DATE '2024-01-07') AS earlier USING (key)
