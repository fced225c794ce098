WITH skus AS (
    SELECT l3_item_code, coalesce(sum(units), 0)::BIGINT AS units, total_stock,
           if(total_stock < 0, 0, total_stock) AS stock
    FROM (FROM demand_entries WHERE business_date BETWEEN DATE '2023-12-19' AND DATE '2024-01-15')
    FULL JOIN positions USING (l3_item_code)
    WHERE l3_item_code IS NOT NULL
    GROUP BY ALL
)
SELECT l3_item_code, units, total_stock, 28 * stock / nullif(units, 0) AS cover_days,
       units / nullif(units + stock, 0) AS sell_through
FROM skus
