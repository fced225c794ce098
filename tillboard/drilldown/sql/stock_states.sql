SELECT real_stock_qty > 0 AS has_real, backordered_stock_qty > 0 AS has_backordered,
       count(l3_item_code) AS skus, sum(total_stock)::BIGINT AS total_stock
FROM positions
GROUP BY ALL
