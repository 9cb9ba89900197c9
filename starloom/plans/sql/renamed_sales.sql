WITH renamed(order_number, product_number, customer_id, order_date, shipping_date, due_date,
             quantity, price, sales_amount) AS (
    SELECT * EXCLUDE (sls_sales), sls_sales FROM silver_sales
)
SELECT * FROM renamed
