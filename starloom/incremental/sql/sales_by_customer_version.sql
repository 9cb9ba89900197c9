SELECT sales.*, version_no
FROM upsert_sales_orders sales
LEFT JOIN customer_history
    ON cst_id = sls_cust_id
    AND coalesce(valid_from, '-infinity') < sls_order_dt + INTERVAL 1 DAY
    AND coalesce(valid_to, 'infinity') >= sls_order_dt + INTERVAL 1 DAY
