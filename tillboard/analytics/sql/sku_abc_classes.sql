WITH sales AS (
    SELECT l3_item_code, round(sum(price), 2)::DECIMAL(27, 2) AS amount
    FROM sku_lines
    WHERE l3_item_code IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(amount) OVER best_first AS so_far,
           sum(amount) OVER () AS everything
    FROM sales
    WINDOW best_first AS (ORDER BY amount DESC, l3_item_code)
)
SELECT l3_item_code, amount, sales_rank, so_far::DOUBLE / everything::DOUBLE AS running_share,
       CASE WHEN (so_far - amount) * 5 < everything * 4 THEN 'A'
            WHEN (so_far - amount) * 20 < everything * 19 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
