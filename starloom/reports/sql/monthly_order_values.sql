-- The sorted values from which approx_order_value_quantiles picks.
WITH valued AS (
    SELECT sum(sls_sales) AS value, min(sls_order_dt) AS day
    FROM silver_sales
    WHERE sls_ord_num IS NOT NULL
    GROUP BY sls_ord_num
)
SELECT date_trunc('month', day)::DATE AS order_month, list(value ORDER BY value) AS order_values
FROM valued
WHERE value IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
