SELECT f[1] AS id, f[2] AS cat, f[3] AS sub_cat, f[4] AS maintenance
FROM extract_fields
WHERE source_table = 'erp_px_cat_g1v2' AND is_loaded
