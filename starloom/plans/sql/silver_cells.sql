-- Every row of the cleansed layer as a list of its values.
SELECT 'crm_cust_info' AS table_name, [*COLUMNS(*)] AS cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_customers)
UNION ALL SELECT 'crm_prd_info', [*COLUMNS(*)]
FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_products)
UNION ALL SELECT 'crm_sales_details', [*COLUMNS(*)]
FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_sales)
UNION ALL SELECT 'erp_cust_az12', [*COLUMNS(*)]
FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_demographics)
UNION ALL SELECT 'erp_loc_a101', [*COLUMNS(*)] FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2', [*COLUMNS(*)] FROM silver_categories
