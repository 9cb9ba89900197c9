SELECT *, to_json(t) AS original FROM crm_prd_info t
