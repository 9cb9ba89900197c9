SELECT country, product_line, count(*) AS line_count,
       count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_key) AS customer_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM flat_sales
GROUP BY ALL
