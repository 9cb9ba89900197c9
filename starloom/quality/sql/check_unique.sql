WITH cells(table_name, column_name, key_value) AS (
    SELECT 'dim_customers', unnest(['customer_key', 'customer_id', 'customer_number']),
           unnest([customer_key::VARCHAR, customer_id::VARCHAR, customer_number])
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products', unnest(['product_key', 'product_id', 'product_number']),
           unnest([product_key::VARCHAR, product_id::VARCHAR, product_number])
    FROM dim_products
)
SELECT *, count(*) AS duplicate_count FROM cells GROUP BY ALL HAVING duplicate_count > 1
