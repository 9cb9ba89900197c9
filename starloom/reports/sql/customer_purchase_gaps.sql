WITH days AS (
    SELECT DISTINCT sls_cust_id, sls_order_dt AS day
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt < DATE '2025-01-01'
), gaps AS (
    SELECT *, (day - lag(day) OVER (PARTITION BY sls_cust_id ORDER BY day))::INT AS gap FROM days
)
SELECT sls_cust_id, count(*) AS purchase_days,
       list(gap ORDER BY gap NULLS LAST)[ceil(count(gap) / 2)::BIGINT] AS median_gap,
       max(gap) AS longest_gap, (DATE '2025-01-01' - max(day))::INT AS silent_days,
       silent_days > longest_gap AS is_overdue
FROM gaps
GROUP BY sls_cust_id
HAVING purchase_days >= 2
