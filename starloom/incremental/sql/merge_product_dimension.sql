WITH kept AS (
    SELECT * FROM dim_products
    WHERE product_number IS NOT NULL
    QUALIFY product_key = max(product_key) OVER (PARTITION BY product_number)
), incoming AS (
    SELECT * FROM next_dim_products
    WHERE product_number IS NOT NULL
    QUALIFY product_key = max(product_key) OVER (PARTITION BY product_number)
), matched AS (
    SELECT incoming.* REPLACE (kept.product_key AS product_key)
    FROM incoming JOIN kept ON kept.product_number = incoming.product_number
)
SELECT *, 'unchanged' AS status FROM (FROM matched INTERSECT FROM kept)
UNION ALL SELECT *, 'updated' FROM (FROM matched EXCEPT FROM kept)
UNION ALL SELECT *, 'retired' FROM kept ANTI JOIN incoming USING (product_number)
UNION ALL
SELECT * REPLACE (
    (SELECT count(*) FROM dim_products) + row_number() OVER (ORDER BY product_key) AS product_key
), 'inserted'
FROM incoming ANTI JOIN kept USING (product_number)
