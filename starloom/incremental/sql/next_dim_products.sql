-- Reads crm_prd_next in place of crm_prd_info.
SELECT * FROM dim_products
