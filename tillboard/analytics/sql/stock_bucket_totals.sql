SELECT stock_type, stock_status, bucket, count(*) AS stock_rows,
       count(DISTINCT l3_item_code) AS skus, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM stock_rows
GROUP BY ALL
