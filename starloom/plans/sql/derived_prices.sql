SELECT * EXCLUDE (implied) REPLACE (if(sls_price > 0, sls_price, implied) AS sls_price)
FROM (SELECT *, sls_sales::BIGINT // nullif(sls_quantity, 0) AS implied FROM crm_sales_details)
