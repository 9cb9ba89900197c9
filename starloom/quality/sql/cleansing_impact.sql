-- Reads traced_customers in place of crm_cust_info.
-- Reads traced_products in place of crm_prd_info.
-- Reads traced_sales in place of crm_sales_details.
-- Reads traced_demographics in place of erp_cust_az12.
-- Reads traced_locations in place of erp_loc_a101.
-- Reads traced_categories in place of erp_px_cat_g1v2.
WITH records(table_name, original, record) AS (
    SELECT 'crm_cust_info', original, to_json(t) FROM silver_customers t
    UNION ALL SELECT 'crm_prd_info', original, to_json(t) FROM silver_products t
    UNION ALL SELECT 'crm_sales_details', original, to_json(t) FROM silver_sales t
    UNION ALL SELECT 'erp_cust_az12', original, to_json(t) FROM silver_demographics t
    UNION ALL SELECT 'erp_loc_a101', original, to_json(t) FROM silver_locations t
    UNION ALL SELECT 'erp_px_cat_g1v2', original, to_json(t) FROM silver_categories t
), cells AS (
    -- A day equals the timestamp or the integer that begins with the same eight digits.
    SELECT table_name, column_name, record,
           original ->> column_name AS raw, record ->> column_name AS cleansed,
           if(regexp_matches(column_name, '_(dt|date)$'),
              replace(raw, '-', '')[:8] = replace(cleansed, '-', ''), raw = cleansed) AS is_equal
    FROM raw_columns LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name,
       count(record) FILTER (is_equal OR (raw IS NULL AND cleansed IS NULL)) AS same_rows,
       count(cleansed) FILTER (raw IS NULL) AS filled_rows,
       count(raw) FILTER (cleansed IS NULL) AS nulled_rows,
       count(record) FILTER (NOT is_equal) AS changed_rows,
       source_rows - count(record) AS dropped_rows
FROM cells JOIN source_rows USING (table_name)
GROUP BY table_name, column_name, source_rows
