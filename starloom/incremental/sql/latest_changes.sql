SELECT *, count(*) OVER (PARTITION BY cst_id) AS change_count
FROM usable_changes
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY changed_at DESC, change_id DESC) = 1
