SELECT feed, order_no, order_detail_no, business_date, region_code, brand_code, g_department_code,
       item_code, l3_item_code, item_name, price
FROM sku_lines
WHERE window_date = DATE '2024-01-14'
