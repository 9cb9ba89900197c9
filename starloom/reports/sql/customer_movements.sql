WITH visits AS (
    SELECT DISTINCT sls_cust_id, date_trunc('month', sls_order_dt)::DATE AS visit
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt < DATE '2025-01-01'
), aged AS (
    SELECT sls_cust_id, age, (visit + to_months(age::INT))::DATE AS order_month,
           min(visit) OVER (PARTITION BY sls_cust_id) AS first_visit
    FROM (SELECT *, unnest(range(7)) AS age FROM visits)
), states AS (
    SELECT order_month, sls_cust_id, order_month = first_visit AS is_first,
           bool_or(age <= 5) AS is_active, bool_or(age >= 1) AS was_active
    FROM aged
    WHERE order_month < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT order_month, count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (NOT was_active AND NOT is_first) AS returning_customers,
       count(*) FILTER (NOT is_active) AS lapsed_customers,
       count(*) FILTER (is_active) AS active_customers
FROM states
GROUP BY order_month
HAVING bool_or(is_active <> was_active)
