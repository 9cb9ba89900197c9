SELECT * REPLACE (nullif(sls_order_dt, 0) AS sls_order_dt)
FROM crm_sales_details s
WHERE s.sls_order_dt NOT BETWEEN 19000101 AND 20500101
