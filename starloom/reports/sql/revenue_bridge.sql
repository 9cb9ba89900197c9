WITH sold AS (
    SELECT sls_prd_key, year(sls_order_dt)::INT AS order_year,
           sum(sls_quantity) AS units, sum(sls_sales) AS amount
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
      AND sls_sales IS NOT NULL AND sls_quantity > 0
    GROUP BY ALL
), compared AS (
    SELECT order_year, earlier.amount AS was, sold.amount AS is_now,
           (sold.units - earlier.units) * earlier.amount // earlier.units AS volume
    FROM sold
    FULL JOIN (SELECT * REPLACE (order_year + 1 AS order_year) FROM sold) earlier
        USING (sls_prd_key, order_year)
)
SELECT order_year, sum(was)::BIGINT AS previous_sales,
       coalesce(sum(is_now) FILTER (was IS NULL), 0)::BIGINT AS new_products,
       coalesce(-sum(was) FILTER (is_now IS NULL), 0)::BIGINT AS lost_products,
       coalesce(sum(volume), 0)::BIGINT AS volume_effect,
       coalesce(sum(is_now - was - volume), 0)::BIGINT AS price_effect,
       sum(is_now)::BIGINT AS sales_amount
FROM compared
GROUP BY order_year
HAVING count(was) > 0 AND count(is_now) > 0
