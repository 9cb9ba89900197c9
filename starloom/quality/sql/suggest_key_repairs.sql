WITH spelled AS (
    SELECT *, regexp_replace(regexp_replace(upper(key_value), '[^\p{L}\p{N}]', '', 'g'),
                             '^(NAS)+', '') AS essence
    FROM join_keys
    WHERE join_name <> 'sales_customer'
)
SELECT join_name, missed.key_value, missed.left_rows, min(meant.key_value) AS suggested_key
FROM spelled missed JOIN spelled meant USING (join_name, essence)
WHERE essence <> '' AND missed.right_rows = 0 AND meant.right_rows > 0
GROUP BY ALL
HAVING count(*) = 1
