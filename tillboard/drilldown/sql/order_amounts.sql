SELECT feed, order_no, sum(price)::DECIMAL(28, 4) AS price_sum,
       round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS amount
FROM details
GROUP BY ALL
