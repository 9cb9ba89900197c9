WITH cells AS (
    SELECT unnest(['sls_cust_id', 'sls_prd_key']) AS column_name,
           unnest([sls_cust_id::VARCHAR, sls_prd_key]) AS key_value, total_rows
    FROM (SELECT *, count(*) OVER () AS total_rows FROM crm_sales_details)
)
SELECT column_name, key_value, count(*) AS row_estimate, total_rows
FROM cells
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING 200 * row_estimate >= total_rows
