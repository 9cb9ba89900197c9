WITH counted(check_name, table_name, findings) AS (
    SELECT 'primary_key', table_name, count(layer) FILTER (layer = 'silver')
    FROM source_tables LEFT JOIN check_primary_key USING (table_name)
    WHERE table_name IN ('crm_cust_info', 'crm_prd_info')
    GROUP BY table_name
    UNION ALL SELECT 'whitespace', 'crm_cust_info', count(*)
              FROM silver_customers WHERE regexp_matches(cst_key, '^ | $')
    UNION ALL SELECT 'whitespace', 'crm_prd_info', count(*)
              FROM silver_products WHERE regexp_matches(prd_nm, '^ | $')
    UNION ALL SELECT 'whitespace', 'erp_px_cat_g1v2', count(*)
              FROM silver_categories
              WHERE list_bool_or([regexp_matches(x, '^ | $') FOR x IN [cat, sub_cat, maintenance]])
    UNION ALL SELECT 'non_negative', 'crm_prd_info', count(*) FROM check_product_costs
    UNION ALL SELECT 'date_order', 'crm_prd_info', count(*) FROM check_product_periods
    UNION ALL SELECT 'date_order', 'crm_sales_details', count(*) FROM check_sales_date_order
    UNION ALL SELECT 'int_dates', 'crm_sales_details', count(*) FROM check_due_dates
    UNION ALL SELECT 'amounts', 'crm_sales_details', count(*) FROM check_amounts
    UNION ALL SELECT 'date_range', 'erp_cust_az12', count(*) FROM check_birthdates
    UNION ALL
    SELECT 'domain', table_name, count(column_name)
    FROM source_tables LEFT JOIN profile_domain USING (table_name)
    WHERE table_name <> 'crm_sales_details'
    GROUP BY table_name
)
SELECT *, if(check_name = 'domain', 'review', if(findings = 0, 'pass', 'fail')) AS status
FROM counted
