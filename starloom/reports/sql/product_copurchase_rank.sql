WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product, unnest([product_b, product_a]) AS neighbour,
           pair_orders
    FROM product_pair_affinity
), products AS (
    SELECT product, count(*) AS neighbours, sum(pair_orders) AS weight, count(*) OVER () AS n
    FROM links
    GROUP BY product
), scores(iteration, product, score) AS (
    SELECT 0, product, 1 / n FROM products
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / n + 0.85 * sum(score * pair_orders / weight)
    FROM scores JOIN links USING (product) JOIN products USING (product)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n
)
SELECT product AS sls_prd_key, neighbours, score
FROM scores JOIN products USING (product)
WHERE iteration = 20
