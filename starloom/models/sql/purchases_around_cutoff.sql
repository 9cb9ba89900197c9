-- What product_recommendations learns from, and the later purchases that it is judged by.
SELECT DISTINCT sls_order_dt < '2024-07-01' AS is_earlier, sls_cust_id, sls_prd_key
FROM silver_sales
WHERE sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_order_dt <= '2024-12-31'
