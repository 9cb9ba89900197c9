SELECT sls_ord_num AS order_number,
       if(count(DISTINCT sls_cust_id) = 1, min(sls_cust_id), NULL) AS customer_id,
       count(*) AS line_count,
       coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
       min(sls_order_dt) AS order_date,
       min(sls_ship_dt) AS first_shipping_date,
       if(count(sls_ship_dt) = line_count, max(sls_ship_dt), NULL) AS completion_date,
       CASE WHEN count(*) FILTER (sls_ship_dt <= sls_due_dt) = line_count THEN true
            WHEN count(*) FILTER (sls_ship_dt > sls_due_dt) > 0 THEN false END AS is_on_time
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
