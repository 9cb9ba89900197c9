SELECT f[1] AS cid, f[2] AS cntry
FROM extract_fields
WHERE source_table = 'erp_loc_a101' AND is_loaded
