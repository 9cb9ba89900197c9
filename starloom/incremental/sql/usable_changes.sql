-- One copy of each change that can be applied, with its values cleansed.
SELECT DISTINCT * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'N/A')
        AS cst_marital_status,
    coalesce(MAP {'M': 'Male', 'F': 'Female'}[upper(trim(cst_gndr, ' '))], 'N/A') AS cst_gndr,
    cst_create_date::DATE AS cst_create_date
)
FROM crm_cust_changes
WHERE cst_id IS NOT NULL AND change_op IN ('I', 'U', 'D')
