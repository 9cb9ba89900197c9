WITH aged AS (
    SELECT *, year(order_date) - year(birthdate)
              - (strftime(order_date, '%m%d') < strftime(birthdate, '%m%d'))::INT AS years
    FROM flat_sales
    WHERE customer_key IS NOT NULL
), grouped AS (
    SELECT category,
           if(birthdate >= DATE '1924-01-01' AND years >= 0, years // 10 * 10, NULL)::INT
               AS age_decade,
           gender, marital_status, count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM aged
    GROUP BY ALL
)
SELECT *, sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY category), 0) AS category_share
FROM grouped
