WITH records AS (
    SELECT master_id, cluster_size, cst_id AS customer_id, cst_create_date AS create_date,
           trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
           cntry AS country, bdate AS birthdate,
           CASE upper(trim(cst_marital_status, ' '))
               WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' END AS marital_status,
           CASE upper(trim(cst_gndr, ' '))
               WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE gen END AS gender
    FROM crm_cust_info
    JOIN customer_identity_clusters USING (cst_id)
    LEFT JOIN silver_demographics d ON d.cid = cst_key
    LEFT JOIN silver_locations l ON l.cid = cst_key
), cells AS (
    SELECT master_id, create_date, customer_id, unnest([1, 2, 3, 4, 5, 6]) AS place,
           unnest([first_name, last_name, country, marital_status, gender,
                   if(birthdate >= DATE '1924-01-01', birthdate::VARCHAR, NULL)]) AS cell
    FROM records
), newest AS (
    SELECT DISTINCT ON (master_id, place) *
    FROM cells
    WHERE trim(cell, ' ') NOT IN ('', 'N/A')
    ORDER BY create_date DESC NULLS LAST, customer_id DESC, cell DESC
), survivors AS (
    SELECT master_id, map_from_entries(list((place, cell))) AS best FROM newest GROUP BY master_id
), people AS (
    SELECT master_id, cluster_size, min(create_date)::DATE AS customer_since
    FROM records GROUP BY ALL
)
SELECT master_id, cluster_size, best[1] AS first_name, best[2] AS last_name, best[3] AS country,
       best[4] AS marital_status, best[5] AS gender, best[6]::DATE AS birthdate, customer_since
FROM people LEFT JOIN survivors USING (master_id)
