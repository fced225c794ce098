WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY style) AS n FROM basket_styles
)
SELECT a.style AS style_1, b.style AS style_2, count(*) AS baskets, a.n AS baskets_1,
       b.n AS baskets_2,
       count(*) * (SELECT count(DISTINCT (feed, order_no)) FROM basket_styles) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b USING (feed, order_no)
WHERE a.style < b.style
GROUP BY a.style, b.style, a.n, b.n
HAVING count(*) >= 5
