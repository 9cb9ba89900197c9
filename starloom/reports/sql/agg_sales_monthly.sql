WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(DISTINCT order_number) AS order_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(sales_amount) OVER (ORDER BY order_month))::BIGINT AS running_sales,
       sales_amount - lag(sales_amount) OVER (ORDER BY order_month) AS sales_change
FROM months
