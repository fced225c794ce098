SELECT feed, order_no, order_detail_no, g_department_code AS department, l1_item_code AS style,
       price
FROM details
