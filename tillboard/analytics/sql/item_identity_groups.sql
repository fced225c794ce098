WITH RECURSIVE links AS (
    SELECT DISTINCT item_code, l3_item_code
    FROM details JOIN allocations USING (feed, order_no, order_detail_no)
    WHERE item_code IS NOT NULL AND l3_item_code IS NOT NULL
),
reached(start, l3_item_code) AS (
    SELECT l3_item_code, l3_item_code FROM links
    UNION
    SELECT start, onward.l3_item_code
    FROM reached JOIN links USING (l3_item_code) JOIN links AS onward USING (item_code)
)
SELECT start AS l3_item_code, min(links.l3_item_code) AS group_sku,
       count(DISTINCT links.l3_item_code) AS group_skus,
       count(DISTINCT item_code) AS group_item_codes
FROM reached JOIN links USING (l3_item_code)
GROUP BY start
