SELECT * EXCLUDE (expected)
         REPLACE (if(sls_sales > 0 AND expected IS NULL, sls_sales, expected) AS sls_sales)
FROM (SELECT *, abs(sls_price::BIGINT) * sls_quantity AS expected FROM crm_sales_details)
