SELECT latest.cst_id, living.cst_key, living.cst_firstname, living.cst_lastname,
       living.cst_marital_status, living.cst_gndr, living.cst_create_date,
       latest.change_op = 'D' AS is_deleted, latest.change_id AS last_change_id,
       latest.changed_at AS last_changed_at, latest.change_count
FROM latest_changes latest
LEFT JOIN latest_changes living ON living.cst_id = latest.cst_id AND living.change_op <> 'D'
