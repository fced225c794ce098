SELECT business_date, region_code, brand_code, g_department_code,
       count(DISTINCT (feed, order_no)) AS orders,
       count(*) AS lines,
       round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS amount,
       round(coalesce(sum(price) FILTER (hour(order_confirmed_datetime) = 17), 0), 2)
           ::DECIMAL(27, 2)
           AS last_hour_amount
FROM sold_lines
GROUP BY ALL
