WITH records(table_name, record) AS (
    SELECT 'crm_cust_info', to_json(t) FROM crm_cust_info t
    UNION ALL SELECT 'crm_prd_info', to_json(t) FROM crm_prd_info t
    UNION ALL SELECT 'crm_sales_details', to_json(t) FROM crm_sales_details t
    UNION ALL SELECT 'erp_cust_az12', to_json(t) FROM erp_cust_az12 t
    UNION ALL SELECT 'erp_loc_a101', to_json(t) FROM erp_loc_a101 t
    UNION ALL SELECT 'erp_px_cat_g1v2', to_json(t) FROM erp_px_cat_g1v2 t
), cells AS (
    -- Integers order by their value; text, dates and timestamps order as they are written.
    SELECT *, record ->> column_name AS cell, declared_length IS NOT NULL AS is_text,
           if(is_text, 0, coalesce(try_cast(cell AS BIGINT), 0)) AS number,
           if(is_text, cell, split_part(cell, '.', 1)) AS shown
    FROM raw_columns LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, count(record) AS row_count,
       count(record) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       first(shown ORDER BY number, cell) FILTER (cell IS NOT NULL) AS min_value,
       last(shown ORDER BY number, cell) FILTER (cell IS NOT NULL) AS max_value,
       if(is_text, count(*) FILTER (regexp_matches(cell, '^ | $')), NULL) AS padded_count,
       if(is_text, count(*) FILTER (length(cell) > declared_length), NULL) AS too_long_count,
       if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM cells
GROUP BY table_name, column_name, is_text
