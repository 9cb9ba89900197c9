SELECT sls_ord_num, count(*) AS line_count,
       count(DISTINCT sls_cust_id) AS customer_count,
       count(DISTINCT sls_order_dt) AS date_count,
       count(*) - count(DISTINCT line) AS repeated_lines
FROM silver_sales line
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING customer_count > 1 OR date_count > 1 OR repeated_lines > 0
