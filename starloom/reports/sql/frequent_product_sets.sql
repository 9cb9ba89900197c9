WITH pairs AS (
    SELECT sls_ord_num, a.product AS product_1, b.product AS product_2
    FROM ordered_products a JOIN ordered_products b USING (sls_ord_num)
    WHERE a.product < b.product
    QUALIFY count(*) OVER (PARTITION BY product_1, product_2) >= 10
), triples AS (
    SELECT pairs.*, product AS product_3
    FROM pairs JOIN ordered_products USING (sls_ord_num)
    WHERE product > product_2
    QUALIFY count(*) OVER (PARTITION BY product_1, product_2, product_3) >= 10
), candidates AS (
    SELECT triples.*, product AS product_4
    FROM triples JOIN ordered_products USING (sls_ord_num)
    WHERE product > product_3
    UNION ALL SELECT *, NULL FROM triples
)
SELECT product_1, product_2, product_3, product_4, count(*) AS order_count
FROM candidates
GROUP BY ALL
HAVING order_count >= 10
