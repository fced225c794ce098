WITH lines AS (
    SELECT *, business_date = DATE '2024-01-15' AS today,
           (order_confirmed_datetime + INTERVAL 6 HOUR)::TIME <= TIME '18:00:00' AS early
    FROM sold_lines
    WHERE business_date BETWEEN DATE '2023-12-18' AND DATE '2024-01-15'
)
SELECT region_code,
       round(coalesce(sum(price) FILTER (today), 0), 2)::DECIMAL(27, 2) AS amount_so_far,
       coalesce(sum(price) FILTER (early AND NOT today), 0)::DOUBLE
           / nullif(sum(price) FILTER (NOT today), 0)::DOUBLE AS usual_share,
       CASE WHEN usual_share > 0 THEN amount_so_far / usual_share END AS projected_amount
FROM lines
WHERE early OR NOT today
GROUP BY region_code
