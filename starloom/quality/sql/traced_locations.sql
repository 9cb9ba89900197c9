SELECT *, to_json(t) AS original FROM erp_loc_a101 t
