WITH zoned AS (
    SELECT *,
           CASE region_code
               WHEN 'AU' THEN 'Australia/Adelaide' WHEN 'CA' THEN 'America/St_Johns'
               WHEN 'EU' THEN 'Europe/Berlin' WHEN 'KR' THEN 'Asia/Seoul'
               WHEN 'SG' THEN 'Asia/Singapore' WHEN 'TW' THEN 'Asia/Taipei'
               WHEN 'US' THEN 'America/New_York' ELSE 'Asia/Tokyo'
           END AS time_zone,
           (timezone(time_zone, timezone('UTC', order_confirmed_datetime)) - INTERVAL 3 HOUR)::DATE
               AS local_date
    FROM sold_lines
)
SELECT region_code, local_date, time_zone, count(DISTINCT (feed, order_no)) AS orders,
       count(*) AS lines, round(coalesce(sum(price), 0), 2)::DECIMAL(27, 2) AS amount,
       round(coalesce(sum(price) FILTER (local_date <> business_date), 0), 2)::DECIMAL(27, 2)
           AS shifted_amount
FROM zoned
GROUP BY ALL
