WITH figures AS (
    SELECT product_key, product_number, category,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(f.quantity), 0)::BIGINT AS quantity,
           coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount,
           coalesce(sum(f.sales_amount - f.quantity::BIGINT * cost), 0)::BIGINT AS margin
    FROM dim_products LEFT JOIN fact_sales f USING (product_key)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY category ORDER BY sales_amount DESC) AS category_rank
FROM figures
