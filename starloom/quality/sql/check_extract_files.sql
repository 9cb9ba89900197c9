WITH files AS (
    SELECT DISTINCT source_table, file_id
    FROM extract_lines JOIN source_tables ON table_name = source_table
)
SELECT source_table, file_id, count(line_no) AS data_lines,
       count(*) FILTER (NOT has_width) AS bad_width,
       count(*) FILTER (has_width AND NOT is_loaded) AS bad_value,
       min(line_no) FILTER (NOT is_loaded) AS first_bad_line,
       if(first_bad_line IS NULL, 'pass', 'fail') AS status
FROM files LEFT JOIN extract_fields USING (source_table, file_id)
GROUP BY source_table, file_id
