SELECT table_name, source_rows, count(cells) AS loaded_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       coalesce(sum(len([x FOR x IN cells IF x = 'N/A'])), 0)::BIGINT AS na_cells,
       if(count(cells) > 0, TIMESTAMP '2025-01-01', NULL) AS dwh_create_date
FROM source_rows LEFT JOIN silver_cells USING (table_name)
GROUP BY table_name, source_rows
