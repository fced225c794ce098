WITH hours AS (
    SELECT feed, date_trunc('hour', loaded_datetime) AS loaded_hour, count(*) AS n,
           list_sort(list(floor(epoch(loaded_datetime - changed_datetime))::BIGINT)) AS ascending
    FROM dated_changes
    GROUP BY ALL
)
SELECT feed, loaded_hour, n AS changes, ascending[(n + 1) // 2] AS p50,
       ascending[(99 * n + 99) // 100] AS p99, ascending[n] AS p100
FROM hours
