SELECT feed, order_no, order_detail_no, order_status, item_code, price
FROM headers JOIN details USING (feed, order_no)
