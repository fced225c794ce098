WITH sized AS (
    SELECT l1_item_code, region_code, display_size_code, count(*) AS n
    FROM sold_lines
    WHERE l1_item_code IS NOT NULL AND display_size_code IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT l1_item_code, regions.region_code, display_size_code,
           sum(if(sized.region_code IS NOT DISTINCT FROM regions.region_code, n, 0))::BIGINT
               AS lines,
           sum(n) AS everywhere
    FROM (SELECT DISTINCT l1_item_code, region_code FROM sized) AS regions
    JOIN sized USING (l1_item_code)
    GROUP BY ALL
)
SELECT * EXCLUDE (everywhere),
       lines / sum(lines) OVER curve AS region_share,
       everywhere / sum(everywhere) OVER curve AS overall_share
FROM grid
WINDOW curve AS (PARTITION BY l1_item_code, region_code)
