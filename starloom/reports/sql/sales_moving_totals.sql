WITH days AS (
    SELECT sls_prd_key, sls_order_dt, coalesce(sum(sls_sales), 0)::BIGINT AS day_sales
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(day_sales) OVER (product RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS sales_7d,
       (sum(day_sales) OVER (product RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS sales_28d,
       (sum(day_sales) OVER product_year)::BIGINT AS sales_ytd
FROM days
WINDOW product AS (PARTITION BY sls_prd_key ORDER BY sls_order_dt),
       product_year AS (PARTITION BY sls_prd_key, year(sls_order_dt) ORDER BY sls_order_dt)
