SELECT cst_id, cst_gndr, gen, coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A') AS gender
FROM integrated_customers
