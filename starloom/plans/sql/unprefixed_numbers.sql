SELECT * REPLACE (regexp_replace(cid, '^NAS', '') AS cid) FROM erp_cust_az12
