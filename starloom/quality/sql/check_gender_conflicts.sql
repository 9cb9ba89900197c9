SELECT cst_gndr AS crm_gender, gen AS erp_gender, gender,
       list_has_all([cst_gndr, gen], ['Male', 'Female']) AS is_conflict,
       count(DISTINCT cst_id) AS customer_count
FROM prevailing_genders
GROUP BY ALL
