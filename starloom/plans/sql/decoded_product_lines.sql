SELECT p.* REPLACE (coalesce(label, 'N/A') AS prd_line)
FROM crm_prd_info p LEFT JOIN product_lines ON code = upper(trim(prd_line, ' '))
