SELECT *, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM conformed_customers
WHERE greatest(length(cst_key), length(cst_firstname), length(cst_lastname),
               length(cst_marital_status), length(cst_gndr), 0) <= 50
