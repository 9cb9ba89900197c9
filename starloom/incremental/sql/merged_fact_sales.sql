SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_quantity AS quantity,
       sls_price AS price, sls_sales AS sales_amount
FROM upsert_sales_orders
LEFT JOIN merge_product_dimension ON product_number = sls_prd_key
LEFT JOIN merge_customer_dimension ON customer_id = sls_cust_id
