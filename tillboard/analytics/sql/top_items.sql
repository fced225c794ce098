WITH sales AS (
    SELECT business_date, region_code, brand_code, l3_item_code, count(*) AS lines,
           round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS amount
    FROM sku_lines
    WHERE l3_item_code IS NOT NULL
    GROUP BY ALL
)
SELECT business_date, region_code, brand_code,
       row_number() OVER (
           PARTITION BY business_date, region_code, brand_code ORDER BY amount DESC, l3_item_code
       )::INT AS sales_rank,
       l3_item_code, lines, amount
FROM sales
QUALIFY sales_rank <= 10
