SELECT * FROM crm_prd_info
WHERE greatest(length(prd_key), length(prd_nm), length(prd_line), 0) <= 50
