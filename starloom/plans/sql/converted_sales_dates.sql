WITH days AS (
    SELECT DISTINCT number,
           try(make_date(number // 10000, number // 100 % 100, number % 100)) AS day
    FROM (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS number FROM crm_sales_details)
    WHERE number BETWEEN 10000000 AND 99999999
)
SELECT s.* REPLACE (ordered.day AS sls_order_dt, shipped.day AS sls_ship_dt, due.day AS sls_due_dt)
FROM crm_sales_details s
LEFT JOIN days ordered ON ordered.number = sls_order_dt
LEFT JOIN days shipped ON shipped.number = sls_ship_dt
LEFT JOIN days due ON due.number = sls_due_dt
