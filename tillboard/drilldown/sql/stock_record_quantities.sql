SELECT stock_id, count(quantity) AS known_rows, sum(coalesce(quantity, 0))::BIGINT AS quantity
FROM stock_detail
GROUP BY ALL
