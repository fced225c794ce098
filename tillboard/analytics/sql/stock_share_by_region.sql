WITH quotas AS (
    SELECT *, (total_stock::HUGEINT * lines) // sum(lines) OVER sku AS whole,
           (total_stock::HUGEINT * lines) % sum(lines) OVER sku AS remainder
    FROM (SELECT l3_item_code, region_code, count(*) AS lines, total_stock
          FROM sku_lines JOIN positions USING (l3_item_code)
          WHERE total_stock > 0
          GROUP BY ALL)
    WINDOW sku AS (PARTITION BY l3_item_code)
)
SELECT l3_item_code, region_code, lines, total_stock,
       (whole + (sum(whole) OVER sku
                 + row_number() OVER (sku ORDER BY remainder DESC, region_code NULLS LAST)
                 <= total_stock)::INT)::BIGINT AS stock_share
FROM quotas
WINDOW sku AS (PARTITION BY l3_item_code)
