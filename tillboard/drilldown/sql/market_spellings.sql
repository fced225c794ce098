SELECT region_code, brand_code, upper(region_code) AS report_region,
       upper(brand_code) AS report_brand, count(*) AS header_rows
FROM headers
GROUP BY ALL
