SELECT * FROM silver_sales ANTI JOIN cleansed_delta USING (sls_ord_num)
UNION ALL BY NAME
SELECT * FROM cleansed_delta
WHERE sls_ord_num IS NOT NULL
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY sls_ord_num)
