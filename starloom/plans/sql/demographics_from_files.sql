SELECT f[1] AS cid, day AS bdate, f[3] AS gen
FROM extract_fields LEFT JOIN extract_days ON field = f[2]
WHERE source_table = 'erp_cust_az12' AND has_width
