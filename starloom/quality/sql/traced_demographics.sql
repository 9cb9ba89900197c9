SELECT *, to_json(t) AS original FROM erp_cust_az12 t
