WITH joins AS (
    SELECT unnest(['customer_demographics', 'customer_location', 'product_category',
                   'sales_product', 'sales_customer']) AS join_name
), judged AS (
    SELECT *, key_value IS NOT NULL AND right_rows = 0 AS is_unmatched,
           max(right_rows) OVER (PARTITION BY join_name, upper(trim(key_value, ' '))) > 0 AS is_near
    FROM join_keys
)
SELECT join_name,
       coalesce(sum(j.left_rows), 0)::BIGINT AS left_rows,
       coalesce(sum(j.left_rows) FILTER (key_value IS NULL), 0)::BIGINT AS null_key_rows,
       coalesce(sum(j.left_rows) FILTER (is_unmatched), 0)::BIGINT AS unmatched_rows,
       count(*) FILTER (is_unmatched) AS unmatched_keys,
       coalesce(sum(j.left_rows) FILTER (is_unmatched AND is_near), 0)::BIGINT AS near_miss_rows,
       count(key_value) FILTER (j.left_rows = 0) AS unused_keys
FROM joins LEFT JOIN judged j USING (join_name)
GROUP BY join_name
