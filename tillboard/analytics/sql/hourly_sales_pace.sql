WITH hourly AS (
    SELECT business_date, region_code, trading_hour::INT AS trading_hour,
           round(coalesce(sum(prices) FILTER (sold_in = trading_hour), 0), 2)::DECIMAL(27, 2)
               AS amount
    FROM (SELECT business_date, region_code, (hour(order_confirmed_datetime) + 6) % 24 AS sold_in,
                 sum(price) AS prices
          FROM sold_lines
          GROUP BY ALL),
         range(24) AS hours(trading_hour)
    GROUP BY ALL
),
pace AS (
    SELECT *,
           (sum(amount) OVER (PARTITION BY business_date, region_code ORDER BY trading_hour))
               ::DECIMAL(27, 2) AS running_amount
    FROM hourly
)
SELECT pace.*, earlier.running_amount AS prior_running_amount
FROM pace
LEFT JOIN pace AS earlier
       ON earlier.business_date = pace.business_date - 7
      AND earlier.region_code IS NOT DISTINCT FROM pace.region_code
      AND earlier.trading_hour = pace.trading_hour
