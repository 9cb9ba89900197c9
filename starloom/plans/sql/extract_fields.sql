-- The fields of every data line, and whether their number and their values suit the table.
WITH declared(source_table, types) AS (VALUES
    ('crm_cust_info', ['bigint', 'text', 'text', 'text', 'text', 'text', 'timestamp']),
    ('crm_prd_info', ['bigint', 'text', 'text', 'int', 'text', 'timestamp', 'timestamp']),
    ('crm_sales_details', ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
    ('erp_cust_az12', ['text', 'date', 'text']),
    ('erp_loc_a101', ['text', 'text']),
    ('erp_px_cat_g1v2', ['text', 'text', 'text', 'text'])
), split AS (
    SELECT source_table, file_id, line_no, types,
           [nullif(x, '') FOR x IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS f
    FROM extract_lines JOIN declared USING (source_table)
    WHERE line_no <> 1 AND line_text NOT IN ('', chr(13))
), judged AS (
    SELECT *, list_transform(f, lambda x, i: x IS NULL OR CASE types[i]
        WHEN 'int' THEN regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS BIGINT) IS NOT NULL
        WHEN 'date' THEN regexp_full_match(x, '\d{4}-\d\d-\d\d')
            AND x NOT LIKE '0000%' AND try_cast(x AS DATE) IS NOT NULL
        WHEN 'timestamp'
            THEN regexp_full_match(x, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
            AND x NOT LIKE '0000%' AND try_cast(x AS TIMESTAMP) IS NOT NULL
        ELSE true END) AS fits
    FROM split
)
SELECT source_table, file_id, line_no, f, fits,
       len(f) = len(types) AS has_width,
       len(f) = len(types) AND list_bool_and(fits) AS is_loaded
FROM judged
