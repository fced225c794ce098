WITH daily AS (
    SELECT l3_item_code, day, sum(if(business_date = day, units, 0))::DOUBLE AS units
    FROM demand_entries,
         generate_series(DATE '2023-12-18', DATE '2024-01-14', INTERVAL 1 DAY) AS days(day)
    GROUP BY ALL
),
targets AS (
    -- 1.6448536269514715 is the 95th percentile of the standard normal distribution.
    SELECT l3_item_code, avg(units) AS daily_units, stddev_pop(units) AS daily_spread,
           ceil(14 * daily_units + 1.6448536269514715 * sqrt(14) * daily_spread)::BIGINT
               AS target_stock
    FROM daily
    GROUP BY l3_item_code
),
window_bookings AS (
    SELECT l3_item_code, sum(units)::BIGINT AS units
    FROM demand_entries
    WHERE window_date = DATE '2024-01-14'
    GROUP BY ALL
),
skus AS (
    SELECT l3_item_code, coalesce(daily_units, 0) AS daily_units,
           coalesce(daily_spread, 0) AS daily_spread, total_stock,
           coalesce(units, 0) AS booked_units, coalesce(target_stock, 0) AS target_stock
    FROM targets
    FULL JOIN positions USING (l3_item_code)
    FULL JOIN window_bookings USING (l3_item_code)
)
SELECT *, target_stock - (coalesce(total_stock, 0) - booked_units) AS order_units
FROM skus
WHERE l3_item_code IS NOT NULL AND order_units > 0
