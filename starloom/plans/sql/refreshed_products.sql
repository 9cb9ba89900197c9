SELECT * FROM crm_prd_next
