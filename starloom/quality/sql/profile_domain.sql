WITH cells(table_name, column_name, cell_value) AS (
    SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM silver_products
    UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM silver_categories
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
