WITH events AS (
    SELECT * FROM usable_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY cst_id, changed_at)
    UNION ALL BY NAME SELECT *, 'I' AS change_op FROM silver_customers
), turns AS (
    SELECT *, if(change_op = 'D', NULL,
                 [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr]) AS state
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY cst_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER timeline AS valid_to, count(state) OVER timeline AS opened
    FROM turns
    WINDOW timeline AS (PARTITION BY cst_id ORDER BY changed_at NULLS FIRST)
)
SELECT cst_id, opened::INT AS version_no, cst_key, cst_firstname, cst_lastname, cst_marital_status,
       cst_gndr, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE change_op <> 'D'
