SELECT c.*, bdate, gen, cntry
FROM silver_customers c
LEFT JOIN silver_demographics d ON d.cid = cst_key
LEFT JOIN silver_locations l ON l.cid = cst_key
