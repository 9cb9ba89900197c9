SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, quantity,
       price, sales_amount
FROM renamed_sales
LEFT JOIN dim_products USING (product_number)
LEFT JOIN dim_customers USING (customer_id)
