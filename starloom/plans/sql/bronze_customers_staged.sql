SELECT try_cast(f[1] AS BIGINT) AS cst_id, f[2] AS cst_key, f[3] AS cst_firstname,
       f[4] AS cst_lastname, f[5] AS cst_marital_status, f[6] AS cst_gndr, day AS cst_create_date
FROM extract_fields LEFT JOIN extract_days ON field = f[7]
WHERE source_table = 'crm_cust_info' AND has_width AND fits[1]
