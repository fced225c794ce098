SELECT * FROM headers ANTI JOIN order_change USING (feed, order_no)
UNION ALL
SELECT feed, order_no, order_status, order_confirmed_datetime, region_code, brand_code
FROM last_changes
WHERE change_type <> 'D'
