SELECT l3_item_code, real_stock_qty, backordered_stock_qty FROM positions
