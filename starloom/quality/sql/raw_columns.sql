-- The columns of the raw tables, with the declared length of those that hold text.
SELECT table_name, unnest(map_keys(lengths)) AS column_name,
       unnest(map_values(lengths)) AS declared_length
FROM (VALUES
    ('crm_cust_info', MAP {'cst_id': NULL, 'cst_key': 50, 'cst_firstname': 50, 'cst_lastname': 50,
                           'cst_marital_status': 50, 'cst_gndr': 50, 'cst_create_date': NULL}),
    ('crm_prd_info', MAP {'prd_id': NULL, 'prd_key': 50, 'prd_nm': 50, 'prd_cost': NULL,
                          'prd_line': 50, 'prd_start_dt': NULL, 'prd_end_dt': NULL}),
    ('crm_sales_details', MAP {'sls_ord_num': 50, 'sls_prd_key': 50, 'sls_cust_id': NULL,
                               'sls_order_dt': NULL, 'sls_ship_dt': NULL, 'sls_due_dt': NULL,
                               'sls_sales': NULL, 'sls_quantity': NULL, 'sls_price': NULL}),
    ('erp_cust_az12', MAP {'cid': 50, 'bdate': NULL, 'gen': 20}),
    ('erp_loc_a101', MAP {'cid': 50, 'cntry': 50}),
    ('erp_px_cat_g1v2', MAP {'id': 50, 'cat': 50, 'sub_cat': 50, 'maintenance': 50})
) AS declared(table_name, lengths)
