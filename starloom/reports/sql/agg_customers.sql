SELECT customer_key, customer_id, count(DISTINCT order_number) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2025-01-01' - max(order_date))::INT AS recency_days
FROM dim_customers LEFT JOIN fact_sales USING (customer_key)
GROUP BY customer_key, customer_id
