WITH observations AS (
    SELECT g_department_code, l1_item_code, date_trunc('week', business_date) AS week,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, count(*) AS lines
    FROM paid_lines
    GROUP BY ALL
),
centred AS (
    SELECT g_department_code, l1_item_code, x - avg(x) OVER style AS dx,
           y - avg(y) OVER style AS dy,
           median_price > min(median_price) OVER style AS repriced
    FROM (SELECT *, ln(median_price) AS x, ln(lines / sum(lines) OVER (PARTITION BY week)) AS y
          FROM observations)
    WINDOW style AS (PARTITION BY g_department_code, l1_item_code)
)
SELECT g_department_code, count(DISTINCT l1_item_code) AS styles, count(*) AS observations,
       CASE WHEN bool_or(repriced) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY ALL
