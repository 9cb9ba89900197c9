SELECT f[1] AS cid, try_cast(f[2] AS DATE) AS bdate, f[3] AS gen
FROM extract_fields
WHERE source_table = 'erp_cust_az12' AND is_loaded
