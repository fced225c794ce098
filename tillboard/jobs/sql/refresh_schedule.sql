SELECT run_time,
       window_date + TIME '17:00:00' AS window_start,
       window_date + 1 + TIME '16:59:59' AS window_end,
       count(feed) AS report_rows,
       coalesce(sum(item_price), 0)::DECIMAL(27, 2) AS item_price,
       coalesce(sum(item_quantity), 0)::BIGINT AS item_quantity,
       min(business_date) AS first_business_date,
       max(business_date) AS last_business_date
FROM (VALUES (TIMESTAMP '2024-01-15 12:00:00', DATE '2024-01-14'),
             (TIMESTAMP '2024-01-15 17:59:59', DATE '2024-01-14'),
             (TIMESTAMP '2024-01-15 18:00:00', DATE '2024-01-15'),
             (TIMESTAMP '2024-02-01 12:00:00', DATE '2024-01-31')) AS runs(run_time, window_date)
LEFT JOIN window_reports USING (window_date)
GROUP BY ALL
