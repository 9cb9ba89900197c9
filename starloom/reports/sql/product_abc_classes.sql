WITH revenue AS (
    SELECT sls_prd_key, sum(sls_sales)::BIGINT AS sales_amount
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL
    GROUP BY ALL
    HAVING sales_amount > 0
), ranked AS (
    SELECT *, row_number() OVER best AS sales_rank,
           sum(sales_amount) OVER best - sales_amount AS ahead, sum(sales_amount) OVER () AS total
    FROM revenue
    WINDOW best AS (ORDER BY sales_amount DESC, sls_prd_key)
)
SELECT sls_prd_key, sales_amount, sales_rank, (ahead + sales_amount) / total AS cumulative_share,
       if(100 * ahead < 80 * total, 'A', if(100 * ahead < 95 * total, 'B', 'C')) AS abc_class
FROM ranked
