SELECT row_number() OVER (ORDER BY cst_id) AS customer_no, * FROM silver_customers
