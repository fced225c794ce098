WITH furthest AS (
    SELECT order_no, l3_item_code,
           max((order_cancel_status IS NULL)::INT + live::INT + (live AND counted)::INT) AS passed
    FROM booking_rows
    GROUP BY ALL
)
SELECT feed, business_date,
       CASE WHEN l3_item_code IS NULL THEN 'no_sku'
            WHEN passed IS NULL THEN 'no_booking'
            WHEN passed < 3 THEN ['cancelled', 'novelty', 'uncounted_type'][passed + 1]
            WHEN units = 0 THEN 'zero_quantity'
            ELSE 'booked'
       END AS reason,
       count(*) AS lines,
       round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS amount
FROM sku_lines
LEFT JOIN furthest USING (order_no, l3_item_code)
LEFT JOIN booked USING (order_no, l3_item_code)
GROUP BY ALL
