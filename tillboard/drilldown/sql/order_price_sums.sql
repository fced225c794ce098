SELECT feed, order_no, sum(price)::DECIMAL(28, 4) AS price_sum FROM details GROUP BY ALL
