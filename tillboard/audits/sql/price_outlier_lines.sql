WITH medians AS (
    SELECT l1_item_code, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM paid_lines
    GROUP BY ALL
)
SELECT feed, order_no, order_detail_no, business_date, l1_item_code, price, median_price
FROM paid_lines JOIN medians USING (l1_item_code)
WHERE price > 5 * median_price::DECIMAL(28, 4) OR 5 * price::DECIMAL(28, 4) < median_price
