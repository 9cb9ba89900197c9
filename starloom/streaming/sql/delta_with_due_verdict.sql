SELECT *, sls_due_dt NOT BETWEEN 19000101 AND 20500101 AS has_bad_due_date FROM crm_sales_delta
