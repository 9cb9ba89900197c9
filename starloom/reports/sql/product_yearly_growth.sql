WITH years AS (
    SELECT sls_prd_key, year(sls_order_dt)::INT AS order_year,
           coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, p.sales_amount AS previous_sales,
       (y.sales_amount - p.sales_amount) / if(p.sales_amount > 0, p.sales_amount, NULL) AS growth,
       avg(y.sales_amount) OVER (PARTITION BY y.sls_prd_key) AS average_sales
FROM years y LEFT JOIN years p ON p.sls_prd_key = y.sls_prd_key AND p.order_year = y.order_year - 1
