SELECT rank() OVER (
           ORDER BY business_date, region_code NULLS LAST, brand_code NULLS LAST, item_price DESC,
                    g_department_code NULLS LAST, l3_item_code NULLS LAST
       ) AS sort_rank,
       *
FROM example_report
