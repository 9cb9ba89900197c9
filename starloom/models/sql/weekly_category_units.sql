-- What sales_forecast tries to predict.
SELECT category, date_trunc('week', sls_order_dt)::DATE AS week_start,
       coalesce(sum(sls_quantity), 0) AS units
FROM silver_sales JOIN dim_products ON product_number = sls_prd_key
WHERE category IS NOT NULL AND sls_order_dt IS NOT NULL
GROUP BY ALL
