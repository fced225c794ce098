WITH days AS (
    SELECT l3_item_code, day::DATE AS business_date,
           sum(if(movements.business_date < day, quantity, 0)) <= 0
               AND NOT bool_or(movements.business_date = day AND quantity > 0) AS is_out
    FROM movements
    JOIN generate_series(DATE '2023-12-04', DATE '2024-01-16', INTERVAL 1 DAY) AS calendar(day)
        ON movements.business_date <= day
    GROUP BY 1, 2
),
booked_days AS (
    SELECT l3_item_code, business_date, sum(units) AS units FROM demand_entries GROUP BY ALL
),
all_days AS (
    SELECT business_date, sum(units) AS traffic FROM demand_entries GROUP BY ALL
)
SELECT l3_item_code, count(*) FILTER (is_out) AS out_days,
       coalesce(sum(units) FILTER (is_out), 0)::BIGINT AS booked_units,
       coalesce(sum(units) FILTER (NOT is_out), 0) / sum(traffic) FILTER (NOT is_out)
           * coalesce(sum(traffic) FILTER (is_out), 0) AS expected_units,
       if(expected_units < booked_units, 0, expected_units - booked_units) AS missed_units
FROM days
LEFT JOIN booked_days USING (l3_item_code, business_date)
LEFT JOIN all_days USING (business_date)
GROUP BY l3_item_code
HAVING out_days > 0
