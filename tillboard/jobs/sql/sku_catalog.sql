WITH counted AS (
    SELECT *,
           count(item_code) OVER (PARTITION BY l3_item_code, item_code) AS code_lines,
           count(item_name) OVER (PARTITION BY l3_item_code, item_name) AS name_lines,
           count(g_department_code) OVER (PARTITION BY l3_item_code, g_department_code)
               AS department_lines
    FROM sku_lines
    WHERE l3_item_code IS NOT NULL
)
SELECT l3_item_code,
       first(item_code ORDER BY code_lines DESC, item_code) AS item_code,
       first(item_name ORDER BY name_lines DESC, item_name) AS item_name,
       first(g_department_code ORDER BY department_lines DESC, g_department_code)
           AS g_department_code,
       count(*) AS lines,
       min(business_date) AS first_business_date,
       max(business_date) AS last_business_date
FROM counted
GROUP BY l3_item_code
