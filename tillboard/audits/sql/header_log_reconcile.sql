WITH logged AS (
    FROM dated_changes
    WHERE loaded_datetime <= TIMESTAMP '2024-01-16 18:00:00'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY feed, order_no)
),
compared AS (
    SELECT feed, order_no, change_id, change_type, count(headers.feed) AS header_rows,
           count(headers.feed) FILTER (
               headers.order_status IS NOT DISTINCT FROM logged.order_status
               AND headers.order_confirmed_datetime
                   IS NOT DISTINCT FROM logged.order_confirmed_datetime
               AND headers.region_code IS NOT DISTINCT FROM logged.region_code
               AND headers.brand_code IS NOT DISTINCT FROM logged.brand_code
           ) AS current_rows
    FROM logged LEFT JOIN headers USING (feed, order_no)
    GROUP BY ALL
)
SELECT feed, order_no, change_id,
       CASE WHEN change_type = 'D' THEN if(header_rows > 0, 'not_deleted', NULL)
            WHEN header_rows = 0 THEN 'missing'
            WHEN current_rows = 0 THEN 'stale'
            WHEN current_rows < header_rows THEN 'old_versions'
       END AS issue,
       header_rows, current_rows
FROM compared
WHERE issue IS NOT NULL
