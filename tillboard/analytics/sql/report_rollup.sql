SELECT (4 - grouping(business_date) - grouping(region_code) - grouping(brand_code)
          - grouping(g_department_code))::INT AS total_level,
       business_date, region_code, brand_code, g_department_code,
       count(*) AS report_rows,
       coalesce(sum(item_price), 0)::DECIMAL(27, 2) AS item_price,
       coalesce(sum(item_quantity), 0)::BIGINT AS item_quantity
FROM example_report
GROUP BY ROLLUP (business_date, region_code, brand_code, g_department_code)
