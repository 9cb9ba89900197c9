WITH spellings(spelling, label) AS (
    VALUES ('F', 'Female'), ('FEMALE', 'Female'), ('M', 'Male'), ('MALE', 'Male')
)
SELECT d.* REPLACE (coalesce(label, 'N/A') AS gen)
FROM erp_cust_az12 d
LEFT JOIN spellings ON spelling = upper(trim(regexp_replace(gen, '[\r\n]', '', 'g'), ' '))
