WITH days AS (
    SELECT l3_item_code, day::DATE AS day,
           sum(if(business_date < day, quantity, 0))::BIGINT AS opening_qty,
           sum(if(business_date = day AND quantity > 0, quantity, 0))::BIGINT AS units_in,
           sum(if(business_date = day AND quantity < 0, -quantity, 0))::BIGINT AS units_out,
           sum(quantity)::BIGINT AS closing_qty
    FROM movements
    JOIN generate_series(DATE '2023-12-04', DATE '2024-01-16', INTERVAL 1 DAY) AS calendar(day)
        ON business_date <= day
    GROUP BY 1, 2
),
spells AS (
    SELECT *, opening_qty <= 0 AND units_in = 0 AS is_out,
           count(*) FILTER (NOT is_out) OVER (PARTITION BY l3_item_code ORDER BY day) AS spell
    FROM days
)
SELECT l3_item_code, day AS business_date, opening_qty, units_in, units_out, closing_qty,
       (count(*) FILTER (is_out) OVER (PARTITION BY l3_item_code, spell ORDER BY day))::INT
           AS days_out
FROM spells
