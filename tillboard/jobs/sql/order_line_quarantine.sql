SELECT feed, order_no, order_detail_no, l1_item_code, price,
       CASE WHEN order_no IS NULL OR order_detail_no IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY feed, order_no, order_detail_no) > 1
                THEN 'repeated_key'
            WHEN known.feed IS NULL THEN 'no_header'
            WHEN item_code IS NULL THEN 'incomplete_item_code'
            WHEN '' IN (l1_item_code, display_color_code, display_size_code,
                        display_pattern_length_code) THEN 'incomplete_item_code'
            WHEN NOT coalesce(price >= 0, false) THEN 'bad_price'
       END AS reason
FROM details LEFT JOIN (SELECT DISTINCT feed, order_no FROM headers) AS known USING (feed, order_no)
QUALIFY reason IS NOT NULL
