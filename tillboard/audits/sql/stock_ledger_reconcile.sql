SELECT l3_item_code, ledger_qty, real_stock_qty,
       coalesce(real_stock_qty, 0) - coalesce(ledger_qty, 0) AS difference, last_moved
FROM (
    SELECT l3_item_code, sum(quantity)::BIGINT AS ledger_qty, max(moved_datetime) AS last_moved
    FROM movements
    WHERE moved_datetime <= TIMESTAMP '2024-01-16 18:00:00'
    GROUP BY ALL
)
FULL JOIN positions USING (l3_item_code)
WHERE l3_item_code IS NOT NULL AND difference <> 0
