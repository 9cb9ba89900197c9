WITH lines AS (
    SELECT category, order_date, shipping_date, sales_amount
    FROM flat_sales
    WHERE order_date <= shipping_date
), days AS (
    SELECT DISTINCT category, unnest([order_date, shipping_date]) AS day FROM lines
)
SELECT days.category, day,
       count(*) FILTER (order_date = day) AS ordered_lines,
       count(*) FILTER (shipping_date = day) AS shipped_lines,
       count(*) FILTER (shipping_date > day) AS open_lines,
       coalesce(sum(sales_amount) FILTER (shipping_date > day), 0)::BIGINT AS open_amount
FROM days JOIN lines
    ON lines.category IS NOT DISTINCT FROM days.category
    AND day BETWEEN order_date AND shipping_date
GROUP BY ALL
