SELECT feed, order_no, order_detail_no, item_code FROM details
