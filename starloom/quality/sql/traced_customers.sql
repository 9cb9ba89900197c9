SELECT *, to_json(t) AS original FROM crm_cust_info t
