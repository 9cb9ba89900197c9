SELECT 'silver' AS layer, 1 AS run_no, TIMESTAMP '2025-01-01' AS as_of, table_name,
       'loaded' AS status, sum(loaded_rows)::BIGINT AS row_count, NULL::VARCHAR AS error
FROM load_silver
GROUP BY ROLLUP (table_name)
