SELECT l3_item_code, orders, units, real_stock_qty, backordered_stock_qty,
       total_stock - units AS net_stock,
       CASE WHEN total_stock IS NULL THEN 'no_stock_record'
            WHEN units > total_stock THEN 'oversold'
            WHEN units > real_stock_qty THEN 'needs_backorder'
            ELSE 'covered'
       END AS stock_state
FROM (SELECT l3_item_code, count(*) AS orders, sum(units)::BIGINT AS units
      FROM demand_entries
      WHERE window_date = DATE '2024-01-14'
      GROUP BY ALL)
LEFT JOIN positions USING (l3_item_code)
