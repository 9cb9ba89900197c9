-- The true counts behind approx_active_customers.
SELECT grain, date_trunc(grain, sls_order_dt)::DATE AS period_start, count(*) AS line_count,
       count(DISTINCT sls_cust_id) AS customers, count(DISTINCT sls_ord_num) AS orders
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM silver_sales)
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
