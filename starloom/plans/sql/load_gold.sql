SELECT 'fact_sales' AS table_name, year(order_date)::INT AS order_year, count(*) AS row_count,
       max(customer_key) AS max_customer_key, max(product_key) AS max_product_key,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM fact_sales
GROUP BY order_year
UNION ALL SELECT 'dim_customers', NULL, count(*), max(customer_key), NULL, NULL FROM dim_customers
UNION ALL SELECT 'dim_products', NULL, count(*), NULL, max(product_key), NULL FROM dim_products
