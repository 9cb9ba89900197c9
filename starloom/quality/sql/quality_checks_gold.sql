WITH counted(check_name, checked_rows, findings) AS (
    SELECT 'customer_key_unique', count(*),
           (SELECT count(*) FROM check_unique WHERE column_name = 'customer_key')
    FROM dim_customers
    UNION ALL
    SELECT 'product_key_unique', count(*),
           (SELECT count(*) FROM check_unique WHERE column_name = 'product_key')
    FROM dim_products
    UNION ALL
    SELECT 'fact_references', count(*), (SELECT count(*) FROM check_references) FROM fact_sales
)
SELECT *, if(findings = 0, 'pass', 'fail') AS status FROM counted
