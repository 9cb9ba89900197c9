WITH spellings(spelling, label) AS (
    VALUES ('DE', 'Germany'), ('GERMANY', 'Germany'), ('US', 'United States'),
           ('USA', 'United States'), ('UNITED STATES', 'United States'), ('', 'N/A')
)
SELECT l.* REPLACE (coalesce(label, cntry, 'N/A') AS cntry)
FROM unbroken_countries l LEFT JOIN spellings ON spelling = upper(cntry)
