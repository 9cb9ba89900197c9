SELECT country, date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS line_count, avg(days) AS mean_days,
       list(days ORDER BY days)[ceil(count(*) / 2)::BIGINT] AS median_days,
       list(days ORDER BY days)[ceil(9 * count(*) / 10)::BIGINT] AS p90_days,
       count(*) FILTER (shipping_date > due_date) AS after_due_lines
FROM (SELECT *, (shipping_date - order_date)::INT AS days FROM flat_sales)
WHERE days >= 0
GROUP BY country, order_month
