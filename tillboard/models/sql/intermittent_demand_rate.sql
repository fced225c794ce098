WITH daily AS (
    SELECT l3_item_code, business_date, sum(units)::DOUBLE AS units FROM demand_entries GROUP BY ALL
),
gaps AS (
    SELECT *,
           (business_date
            - coalesce(lag(business_date) OVER (PARTITION BY l3_item_code ORDER BY business_date),
                       min(business_date) OVER () - 1))::DOUBLE AS gap
    FROM daily
)
SELECT l3_item_code, count(*) AS demand_days,
       list_reduce(list(units ORDER BY business_date), lambda old, new: 0.9 * old + 0.1 * new)
           AS smoothed_size,
       list_reduce(list(gap ORDER BY business_date), lambda old, new: 0.9 * old + 0.1 * new)
           AS smoothed_interval,
       smoothed_size / smoothed_interval AS daily_rate
FROM gaps
GROUP BY l3_item_code
