-- Reads delta_with_due_verdict in place of crm_sales_details.
WITH judged AS (
    SELECT extracted_at, has_bad_due_date,
           sls_order_dt > least(sls_ship_dt, sls_due_dt) AS is_out_of_order,
           (sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price) IS NOT TRUE
               AS has_bad_amount,
           prd_key IS NULL AS is_unknown
    FROM silver_sales
    LEFT JOIN (SELECT DISTINCT prd_key FROM silver_products) ON prd_key = sls_prd_key
)
SELECT extracted_at, count(*) AS line_count,
       count(*) FILTER (has_bad_due_date) AS bad_due_dates,
       count(*) FILTER (is_out_of_order) AS bad_date_order,
       count(*) FILTER (has_bad_amount) AS bad_amounts,
       count(*) FILTER (is_unknown) AS unknown_products,
       count(*) FILTER (has_bad_due_date OR is_out_of_order OR has_bad_amount OR is_unknown)
           AS bad_lines
FROM judged
GROUP BY extracted_at
