WITH counts AS (
    SELECT sls_order_dt AS day, count(*) AS n FROM silver_sales WHERE day IS NOT NULL GROUP BY day
), days AS (
    SELECT DISTINCT day + 7 * unnest(range(-4, 5))::INT AS order_date FROM counts
), around AS (
    SELECT order_date, order_date + 7 * unnest(range(-4, 5))::INT AS day FROM days
), compared AS (
    SELECT order_date, max(coalesce(n, 0)) FILTER (day = order_date) AS line_count,
           list_sort(list(coalesce(n, 0)) FILTER (day <> order_date)) AS sorted
    FROM around LEFT JOIN counts USING (day)
    GROUP BY order_date
), judged AS (
    SELECT order_date, line_count, greatest(sorted[4], least(line_count, sorted[5])) AS usual_lines
    FROM compared
)
SELECT *, if(line_count < usual_lines, 'low', 'high') AS side
FROM judged
WHERE line_count > 2 * usual_lines + 20 OR usual_lines > 2 * line_count + 20
