WITH measured AS (
    SELECT source_table AS table_name, is_loaded,
           len(f) - list_count(f) AS nulls,
           list_sum([length(x) FOR x IN CASE source_table
               WHEN 'crm_cust_info' THEN f[2:6]
               WHEN 'crm_prd_info' THEN [f[2], f[3], f[5]]
               WHEN 'crm_sales_details' THEN f[1:2]
               WHEN 'erp_cust_az12' THEN [f[1], f[3]]
               ELSE f END]) AS chars
    FROM extract_fields
)
SELECT table_name,
       count(*) FILTER (is_loaded) AS loaded_rows,
       count(*) FILTER (NOT is_loaded) AS rejected_rows,
       coalesce(sum(nulls) FILTER (is_loaded), 0)::BIGINT AS null_cells,
       coalesce(sum(chars) FILTER (is_loaded), 0)::BIGINT AS text_chars
FROM source_tables LEFT JOIN measured USING (table_name)
GROUP BY table_name
