SELECT l1_item_code, display_color_code, display_size_code, display_pattern_length_code,
       count(*) AS detail_rows, item_code
FROM details
GROUP BY ALL
