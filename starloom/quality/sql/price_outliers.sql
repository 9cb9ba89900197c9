WITH priced AS (
    SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_price FROM silver_sales WHERE sls_price > 0
), quartiles AS (
    SELECT sls_prd_key,
           list(sls_price ORDER BY sls_price)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(sls_price ORDER BY sls_price)[ceil(3 * count(*) / 4)::BIGINT] AS q3,
           greatest(q3 - q1, ceil(q3 / 5)) AS spread
    FROM priced
    GROUP BY sls_prd_key
    HAVING count(*) >= 20
)
SELECT priced.*, q1, q3, if(sls_price < q1, 'low', 'high') AS side
FROM priced JOIN quartiles USING (sls_prd_key)
WHERE sls_price NOT BETWEEN q1 - 3 * spread AND q3 + 3 * spread
