WITH starts AS (
    FROM (SELECT *, if(change_type = 'D', 'DELETED', order_status) AS state FROM dated_changes)
    WINDOW life AS (PARTITION BY feed, order_no ORDER BY change_id)
    QUALIFY row_number() OVER life = 1 OR state IS DISTINCT FROM lag(state) OVER life
),
moves AS (
    SELECT feed, state, lead(state) OVER life AS next_state,
           floor(epoch(lead(changed_datetime) OVER life - changed_datetime))::BIGINT AS seconds
    FROM starts
    WINDOW life AS (PARTITION BY feed, order_no ORDER BY change_id)
)
SELECT feed, state, next_state, n AS moves,
       ascending[(50 * n + 99) // 100] AS p50,
       ascending[(90 * n + 99) // 100] AS p90,
       ascending[(99 * n + 99) // 100] AS p99
FROM (SELECT feed, state, next_state, count(*) AS n, list(seconds ORDER BY seconds) AS ascending
      FROM moves
      WHERE seconds IS NOT NULL
      GROUP BY ALL)
