WITH cells(table_name, column_name, cell_value) AS (
    SELECT 'crm_cust_info', 'cst_key', cst_key FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_products
    UNION ALL
    SELECT 'erp_px_cat_g1v2', unnest(['cat', 'sub_cat', 'maintenance']),
           unnest([cat, sub_cat, maintenance])
    FROM silver_categories
)
SELECT *, count(*) AS row_count FROM cells WHERE regexp_matches(cell_value, '^ | $') GROUP BY ALL
