-- uses: delivered_sales
WITH lines AS (
    SELECT feed IS NULL AS was_stored,
        coalesce(if(length(sls_order_dt::text) = 8 AND sls_order_dt > 0,
            strftime(try_strptime(sls_order_dt::text, '%Y%m%d'), '%Y-%m'), NULL),
            'undated') AS order_month,
        was_stored <> (order_month BETWEEN '2024-07' AND '2024-12') AS is_stored,
        CASE WHEN sls_sales > 0 THEN sls_sales
             WHEN sls_quantity > 0 AND sls_price > 0 THEN sls_quantity::bigint * sls_price
             ELSE 0 END AS revenue
    FROM (
        SELECT * FROM crm_sales_details
        UNION ALL BY NAME SELECT * FROM delivered_sales WHERE feed = 'sales_details'
    )
)
SELECT order_month,
    count(*) FILTER (was_stored) AS lines_before, count(*) FILTER (is_stored) AS lines_after,
    sum(if(was_stored, revenue, 0))::bigint AS revenue_before,
    sum(if(is_stored, revenue, 0))::bigint AS revenue_after
FROM lines WHERE was_stored OR is_stored GROUP BY ALL
