WITH stated AS (
    SELECT *, abs(sls_price::BIGINT) * sls_quantity AS expected,
           sls_sales::BIGINT // nullif(sls_quantity, 0) AS implied
    FROM converted_sales_dates
)
SELECT * EXCLUDE (expected, implied) REPLACE (
    if(sls_sales > 0 AND expected IS NULL, sls_sales, expected) AS sls_sales,
    if(sls_price > 0, sls_price, implied) AS sls_price
)
FROM stated
