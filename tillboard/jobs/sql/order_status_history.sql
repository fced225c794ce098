WITH starts AS (
    SELECT *
    FROM (SELECT change_id, feed, order_no, if(change_type = 'D', 'DELETED', order_status) AS state,
                 changed_datetime AS valid_from
          FROM dated_changes)
    WINDOW life AS (PARTITION BY feed, order_no ORDER BY change_id)
    QUALIFY row_number() OVER life = 1 OR state IS DISTINCT FROM lag(state) OVER life
)
SELECT *, lead(valid_from) OVER life AS valid_to, lead(state) OVER life AS next_state,
       lead(change_id) OVER life IS NULL AS is_current
FROM starts
WINDOW life AS (PARTITION BY feed, order_no ORDER BY change_id)
