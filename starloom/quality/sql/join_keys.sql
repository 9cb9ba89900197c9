-- For each join of the star schema, how many rows hold each key on either side.
WITH sides(join_name, is_left, key_value) AS (
    SELECT 'customer_demographics', true, cst_key FROM silver_customers
    UNION ALL SELECT 'customer_demographics', false, cid FROM silver_demographics
    UNION ALL SELECT 'customer_location', true, cst_key FROM silver_customers
    UNION ALL SELECT 'customer_location', false, cid FROM silver_locations
    UNION ALL SELECT 'product_category', true, cat_id FROM current_products
    UNION ALL SELECT 'product_category', false, id FROM silver_categories
    UNION ALL SELECT 'sales_product', true, sls_prd_key FROM silver_sales
    UNION ALL SELECT 'sales_product', false, product_number FROM dim_products
    UNION ALL SELECT 'sales_customer', true, sls_cust_id::VARCHAR FROM silver_sales
    UNION ALL SELECT 'sales_customer', false, customer_id::VARCHAR FROM dim_customers
)
SELECT join_name, key_value,
       count(*) FILTER (is_left) AS left_rows, count(*) FILTER (NOT is_left) AS right_rows
FROM sides
GROUP BY ALL
