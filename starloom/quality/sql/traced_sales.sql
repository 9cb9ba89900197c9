SELECT *, to_json(t) AS original FROM crm_sales_details t
