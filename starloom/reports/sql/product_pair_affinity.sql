WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM ordered_products
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       count(*) * (SELECT count(DISTINCT sls_ord_num) FROM counted) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b USING (sls_ord_num)
WHERE a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING pair_orders >= 3
