WITH purchases AS (
    SELECT extracted_at, sls_cust_id, count(*) AS line_count
    FROM crm_sales_delta ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
    WHERE sls_cust_id IS NOT NULL
    GROUP BY ALL
)
SELECT purchases.*, change_id, changed_at AS registered_at
FROM purchases
LEFT JOIN crm_cust_changes
    ON change_op = 'I' AND cst_id = sls_cust_id
    AND changed_at BETWEEN extracted_at - INTERVAL 168 HOURS AND extracted_at + INTERVAL 168 HOURS
QUALIFY row_number() OVER (
    PARTITION BY extracted_at, sls_cust_id ORDER BY changed_at, change_id) = 1
