WITH order_values AS (
    SELECT business_date, region_code, feed, order_no,
           round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS value
    FROM sold_lines
    GROUP BY ALL
),
markets AS (
    SELECT business_date, region_code, count(*) AS n, list(value ORDER BY value) AS ascending
    FROM order_values
    GROUP BY ALL
)
SELECT business_date, region_code, n AS orders,
       ascending[(50 * n + 99) // 100] AS p50,
       ascending[(90 * n + 99) // 100] AS p90,
       ascending[(99 * n + 99) // 100] AS p99,
       ascending[n] AS max_value
FROM markets
