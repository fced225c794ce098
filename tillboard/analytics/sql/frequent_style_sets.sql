WITH triples AS (
    SELECT feed, order_no, a.style AS style_1, b.style AS style_2, c.style AS style_3
    FROM basket_styles AS a
    JOIN basket_styles AS b USING (feed, order_no)
    JOIN basket_styles AS c USING (feed, order_no)
    WHERE a.style < b.style AND b.style < c.style
)
SELECT style_1, style_2, style_3, style_4, count(*) AS baskets
FROM (SELECT *, NULL::VARCHAR AS style_4 FROM triples
      UNION ALL
      SELECT * FROM triples JOIN basket_styles USING (feed, order_no) WHERE style_3 < style)
GROUP BY ALL
HAVING count(*) >= 10
