-- What repeat_purchase_model tries to predict.
SELECT sls_cust_id, max(sls_order_dt) FILTER (sls_order_dt < '2024-07-01') AS last_order_date,
       bool_or(sls_order_dt BETWEEN '2024-07-01' AND '2024-12-31') AS bought_again
FROM silver_sales
WHERE sls_cust_id IS NOT NULL
GROUP BY sls_cust_id
HAVING last_order_date IS NOT NULL
