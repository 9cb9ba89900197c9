SELECT * REPLACE (trim(regexp_replace(maintenance, '[\r\n]', '', 'g'), ' ') AS maintenance)
FROM erp_px_cat_g1v2
