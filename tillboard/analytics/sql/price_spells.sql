WITH days AS (
    SELECT l1_item_code, business_date, first(price ORDER BY n DESC, price) AS price, sum(n) AS n
    FROM (SELECT l1_item_code, business_date, price, count(*) AS n FROM paid_lines GROUP BY ALL)
    GROUP BY ALL
),
spells AS (
    SELECT l1_item_code, min(business_date) AS first_date, max(business_date) AS last_date, price,
           sum(n)::BIGINT AS lines
    FROM (SELECT *, row_number() OVER (PARTITION BY l1_item_code ORDER BY business_date)
                  - row_number() OVER (PARTITION BY l1_item_code, price ORDER BY business_date)
                      AS spell
          FROM days)
    GROUP BY l1_item_code, price, spell
)
SELECT l1_item_code, first_date, last_date, price,
       lag(price) OVER (PARTITION BY l1_item_code ORDER BY first_date) AS previous_price, lines
FROM spells
