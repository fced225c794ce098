SELECT business_date, region_code, brand_code, g_department_code, item_code, l3_item_code,
       item_name,
       count(*) AS lines
FROM sku_lines
GROUP BY ALL
