SELECT COLUMNS('^cst_'), change_id AS last_change_id FROM latest_changes WHERE change_op <> 'D'
UNION ALL
SELECT *, NULL FROM silver_customers ANTI JOIN latest_changes USING (cst_id)
