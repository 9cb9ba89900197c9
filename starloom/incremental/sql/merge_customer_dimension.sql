WITH kept AS (
    SELECT * FROM dim_customers
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
), members(customer_id, customer_number, first_name, last_name, country, marital_status, gender,
           birthdate, create_date) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A'), bdate, cst_create_date
    FROM merge_customer_changes
    LEFT JOIN silver_demographics d ON d.cid = cst_key
    LEFT JOIN silver_locations l ON l.cid = cst_key
), incoming AS (
    SELECT DISTINCT ON (customer_id) *
    FROM members
    ORDER BY country DESC NULLS LAST, gender DESC, birthdate DESC NULLS LAST
), matched AS (
    SELECT customer_key, incoming.* FROM incoming JOIN kept USING (customer_id)
)
SELECT *, 'unchanged' AS status FROM (FROM matched INTERSECT FROM kept)
UNION ALL SELECT *, 'updated' FROM (FROM matched EXCEPT FROM kept)
UNION ALL SELECT *, 'retired' FROM kept ANTI JOIN incoming USING (customer_id)
UNION ALL
SELECT (SELECT count(*) FROM dim_customers) + row_number() OVER (ORDER BY customer_id), *,
       'inserted'
FROM incoming ANTI JOIN kept USING (customer_id)
