WITH queue AS (
    SELECT *,
           sum(units) OVER (PARTITION BY l3_item_code ORDER BY order_confirmed_datetime, order_no)
               AS asked,
           greatest(coalesce(real_stock_qty, 0), 0) AS at_hand,
           at_hand + greatest(coalesce(backordered_stock_qty, 0), 0) AS sellable
    FROM demand_entries LEFT JOIN positions USING (l3_item_code)
    WHERE window_date = DATE '2024-01-14'
),
served AS (
    SELECT *, (least(asked, at_hand) - least(asked - units, at_hand))::BIGINT AS from_real,
           (greatest(asked, sellable) - greatest(asked - units, sellable))::BIGINT AS short_units
    FROM queue
)
SELECT l3_item_code, order_no, order_confirmed_datetime, units, from_real,
       units - from_real - short_units AS from_backorder, short_units
FROM served
