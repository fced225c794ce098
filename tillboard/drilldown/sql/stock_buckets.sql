SELECT l3_item_code, if(bucket = 'real', quantity, 0) AS real_stock_qty,
       if(bucket = 'backordered', quantity, 0) AS backordered_stock_qty
FROM stock_rows
