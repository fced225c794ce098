WITH daily AS (
    SELECT l1_item_code, business_date AS day, count(*) AS n, coalesce(sum(price), 0) AS prices
    FROM sold_lines
    GROUP BY ALL
)
SELECT l1_item_code, business_date,
       (sum(n) FILTER (day = business_date))::BIGINT AS lines,
       round(sum(prices) FILTER (day = business_date), 2)::DECIMAL(27, 2) AS amount,
       (sum(n) FILTER (day > business_date - 7))::BIGINT AS lines_7d,
       round(sum(prices) FILTER (day > business_date - 7), 2)::DECIMAL(27, 2) AS amount_7d,
       round(sum(prices) FILTER (day >= date_trunc('month', business_date)), 2)::DECIMAL(27, 2)
           AS amount_month
FROM (SELECT l1_item_code, day AS business_date FROM daily) JOIN daily USING (l1_item_code)
WHERE day <= business_date
GROUP BY l1_item_code, business_date
