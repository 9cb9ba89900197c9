SELECT * REPLACE (trim(regexp_replace(cntry, '[\r\n]', '', 'g'), ' ') AS cntry) FROM erp_loc_a101
