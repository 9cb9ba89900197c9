SELECT *, to_json(t) AS original FROM erp_px_cat_g1v2 t
