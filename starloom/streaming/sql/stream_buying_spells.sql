WITH paused AS (
    SELECT *, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt)
              AS pause
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt)
              AS spell
    FROM paused
)
SELECT sls_cust_id, min(sls_order_dt) AS first_date, max(sls_order_dt) AS last_date,
       count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM numbered
GROUP BY sls_cust_id, spell
