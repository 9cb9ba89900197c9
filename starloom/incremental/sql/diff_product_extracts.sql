WITH earlier AS (
    SELECT prd_id AS id, list(t ORDER BY t) AS records FROM crm_prd_info t GROUP BY prd_id
), later AS (
    SELECT prd_id AS id, list(t ORDER BY t) AS records FROM crm_prd_next t GROUP BY prd_id
), differing AS (
    SELECT coalesce(earlier.id, later.id) AS prd_id, earlier.records[1] AS a, later.records[1] AS b,
           coalesce(len(earlier.records), 0) AS old_rows,
           coalesce(len(later.records), 0) AS new_rows
    FROM earlier FULL JOIN later ON earlier.id IS NOT DISTINCT FROM later.id
    WHERE earlier.records IS DISTINCT FROM later.records
)
SELECT prd_id, if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS change_type,
       old_rows, new_rows,
       if(old_rows = 1 AND new_rows = 1, concat_ws(',',
           if(a.prd_key IS DISTINCT FROM b.prd_key, 'prd_key', NULL),
           if(a.prd_nm IS DISTINCT FROM b.prd_nm, 'prd_nm', NULL),
           if(a.prd_cost IS DISTINCT FROM b.prd_cost, 'prd_cost', NULL),
           if(a.prd_line IS DISTINCT FROM b.prd_line, 'prd_line', NULL),
           if(a.prd_start_dt IS DISTINCT FROM b.prd_start_dt, 'prd_start_dt', NULL),
           if(a.prd_end_dt IS DISTINCT FROM b.prd_end_dt, 'prd_end_dt', NULL)
       ), NULL) AS changed_columns
FROM differing
