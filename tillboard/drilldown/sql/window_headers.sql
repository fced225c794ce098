SELECT feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code
FROM dated_headers
WHERE window_date = DATE '2024-01-14'
