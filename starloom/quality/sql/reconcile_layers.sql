WITH amounts AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_sales AS stated,
           coalesce(abs(sls_price::BIGINT) * sls_quantity, if(stated > 0, stated, NULL)) AS repaired
    FROM converted_sales_dates
), source AS (
    SELECT order_month, count(*) AS source_rows,
           coalesce(sum(stated), 0)::BIGINT AS bronze_amount,
           coalesce(sum(repaired), 0)::BIGINT AS silver_amount,
           count(*) FILTER (stated IS DISTINCT FROM repaired) AS repaired_rows
    FROM amounts
    GROUP BY ALL
), gold AS (
    SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS gold_rows,
           coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
           coalesce(sum(sales_amount) FILTER (customer_key IS NULL OR product_key IS NULL), 0)
               ::BIGINT AS unmatched_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (month) FROM source JOIN gold ON month IS NOT DISTINCT FROM order_month
