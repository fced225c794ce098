WITH stages AS (
    SELECT feed, order_no,
           max(CASE WHEN NOT active THEN 1 WHEN window_date = DATE '2024-01-14' THEN 3 ELSE 2 END)
               AS stage
    FROM dated_headers
    GROUP BY ALL
),
in_source AS (
    SELECT feed,
           coalesce(['inactive', 'outside_window', 'reported'][stage], 'no_header') AS outcome,
           count(*) AS detail_rows, coalesce(sum(price), 0)::DECIMAL(28, 4) AS source_sum
    FROM details LEFT JOIN stages USING (feed, order_no)
    GROUP BY ALL
),
in_report AS (
    SELECT feed, 'reported' AS outcome, count(*) AS lines, sum(price) AS prices
    FROM sku_lines
    WHERE window_date = DATE '2024-01-14'
    GROUP BY ALL
)
SELECT in_source.*, coalesce(lines, 0) AS sku_lines,
       coalesce(prices, 0)::DECIMAL(28, 4) AS reported_sum
FROM in_source LEFT JOIN in_report USING (feed, outcome)
