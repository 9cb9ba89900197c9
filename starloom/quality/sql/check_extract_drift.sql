WITH lines AS (
    SELECT *, sls_ship_dt - sls_order_dt AS days
    FROM (SELECT * FROM cleansed_delta UNION ALL BY NAME SELECT * FROM silver_sales)
), binned AS (
    SELECT extracted_at, unnest(['quantity', 'price', 'lead_time']) AS trait,
           unnest([if(sls_quantity < 1, 0, if(sls_quantity > 9, 9, sls_quantity)),
                   length(bin(sls_price)),
                   if(days < 0, -1, if(days > 32, 32, days) // 2)]) AS bin
    FROM lines
), shares AS (
    SELECT *, (sum(n) OVER (PARTITION BY extracted_at, trait))::BIGINT AS line_count,
           n / line_count AS share
    FROM (SELECT *, count(*) AS n FROM binned GROUP BY ALL)
)
SELECT e.extracted_at, e.trait, e.line_count,
       sum(greatest(e.share - coalesce(usual.share, 0), 0)) AS drift,
       if(drift > 0.1 + 3 / sqrt(e.line_count), 'fail', 'pass') AS status
FROM shares e
LEFT JOIN (SELECT * FROM shares WHERE extracted_at IS NULL) usual
    ON usual.trait = e.trait AND usual.bin IS NOT DISTINCT FROM e.bin
WHERE e.extracted_at IS NOT NULL
GROUP BY e.extracted_at, e.trait, e.line_count
