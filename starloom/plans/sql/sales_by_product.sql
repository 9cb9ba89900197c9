WITH sold AS (
    SELECT product_key, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
           sum(sales_amount) AS sales_amount
    FROM fact_sales LEFT JOIN dim_customers USING (customer_key)
    GROUP BY product_key
)
SELECT product_key, product_number, cost, coalesce(line_count, 0) AS line_count,
       coalesce(customer_count, 0) AS customer_count,
       coalesce(sales_amount, 0)::BIGINT AS sales_amount
FROM dim_products FULL JOIN sold USING (product_key)
