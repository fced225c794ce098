WITH daily AS (
    SELECT region_code, g_department_code, business_date, sum(n)::BIGINT AS lines
    FROM (
        SELECT region_code, g_department_code, business_date, 1 AS n FROM sold_lines
        UNION ALL
        SELECT region_code, g_department_code,
               unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))
                   ::DATE,
               0
        FROM sold_lines
        GROUP BY region_code, g_department_code
    )
    GROUP BY ALL
),
scored AS (
    SELECT *, median(lines::DOUBLE) OVER earlier AS baseline,
           mad(lines::DOUBLE) OVER earlier AS spread
    FROM daily
    WINDOW earlier AS (
        PARTITION BY region_code, g_department_code ORDER BY business_date
        ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 14
)
SELECT *, (lines - baseline) / greatest(spread, 1) AS score FROM scored WHERE abs(score) >= 5
