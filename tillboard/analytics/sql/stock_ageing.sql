WITH known AS (
    FROM movements WHERE business_date <= DATE '2024-01-16'
),
lots AS (
    SELECT l3_item_code, business_date AS lot_date, sum(quantity)::BIGINT AS units_in
    FROM known
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT l3_item_code, lot_date AS business_date, units_in,
       least(units_in,
             sum(quantity) FILTER (known.business_date <= lot_date OR quantity < 0))::BIGINT
           AS units_left,
       (DATE '2024-01-16' - lot_date)::INT AS age_days
FROM lots JOIN known USING (l3_item_code)
GROUP BY l3_item_code, lot_date, units_in
HAVING units_left > 0
