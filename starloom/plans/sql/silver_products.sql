SELECT prd_id, replace(prd_key[:5], '-', '_') AS cat_id, p.* EXCLUDE (prd_id) REPLACE (
    prd_key[7:] AS prd_key,
    coalesce(prd_cost, 0) AS prd_cost,
    coalesce(label, 'N/A') AS prd_line,
    prd_start_dt::DATE AS prd_start_dt
)
FROM dated_product_versions p LEFT JOIN product_lines ON code = upper(trim(prd_line, ' '))
