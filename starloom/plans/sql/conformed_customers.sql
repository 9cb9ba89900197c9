SELECT * REPLACE (cst_create_date::DATE AS cst_create_date) FROM crm_cust_info
