WITH sizes AS (
    SELECT l1_item_code, display_color_code, display_size_code,
           coalesce(sum(real_stock_qty), 0) AS stock
    FROM (FROM (SELECT DISTINCT l1_item_code, display_color_code, display_size_code, l3_item_code
                FROM sku_lines)
          WHERE COLUMNS(*) IS NOT NULL)
    LEFT JOIN positions USING (l3_item_code)
    GROUP BY ALL
)
SELECT l1_item_code, display_color_code, count(*) AS sizes,
       count(*) FILTER (stock <= 0) AS sizes_out,
       string_agg(display_size_code, ',' ORDER BY display_size_code) FILTER (stock <= 0)
           AS out_list,
       (sum(stock) FILTER (stock > 0))::BIGINT AS stock_left
FROM sizes
GROUP BY ALL
HAVING min(stock) <= 0 AND max(stock) > 0
