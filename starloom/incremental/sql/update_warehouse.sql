SELECT date_trunc('month', order_date)::DATE AS order_month, country, category,
       count(*) AS line_count,
       count(*) FILTER (f.customer_key IS NULL OR f.product_key IS NULL) AS unmatched_lines,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
       max(f.customer_key) AS max_customer_key, max(f.product_key) AS max_product_key
FROM merged_fact_sales f
LEFT JOIN merge_customer_dimension USING (customer_key)
LEFT JOIN merge_product_dimension USING (product_key)
GROUP BY ALL
