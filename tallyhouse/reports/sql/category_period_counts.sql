-- The exact counts that the sketches estimate.
-- uses: enriched_sales
SELECT category, grain, date_trunc(grain, order_date)::date AS period_start,
    count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_number) AS order_count
FROM enriched_sales, unnest(['month', 'quarter', 'year']) AS grains(grain)
WHERE order_date IS NOT NULL GROUP BY ALL
