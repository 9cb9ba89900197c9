WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(trim(cst_key, ' ')), '') AS number
    FROM identified_customers
), links(one, other) AS (
    SELECT a.cst_id, b.cst_id FROM numbers a JOIN numbers b USING (number)
    UNION SELECT customer_id_a, customer_id_b FROM customer_duplicate_pairs
    UNION SELECT customer_id_b, customer_id_a FROM customer_duplicate_pairs
), reached(cst_id, member) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION SELECT cst_id, other FROM reached JOIN links ON one = member
)
SELECT cst_id, min(member) AS master_id, count(*) AS cluster_size FROM reached GROUP BY cst_id
