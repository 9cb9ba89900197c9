WITH lines AS (
    SELECT *, true AS is_old FROM silver_sales
    UNION ALL BY NAME SELECT *, false AS is_old FROM upsert_sales_orders
)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_prd_key,
       count(*) FILTER (is_old) AS old_lines,
       coalesce(sum(sls_sales) FILTER (is_old), 0)::BIGINT AS old_sales,
       count(*) FILTER (NOT is_old) AS new_lines,
       coalesce(sum(sls_sales) FILTER (NOT is_old), 0)::BIGINT AS new_sales
FROM lines
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
HAVING old_lines <> new_lines OR old_sales <> new_sales
