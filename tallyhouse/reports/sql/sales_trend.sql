-- uses: sales_records
SELECT grain, date_trunc(grain, order_date)::date AS period_start, sum(revenue)::bigint AS revenue,
    coalesce(sum(quantity), 0)::bigint AS units, count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_id) AS customer_count
FROM sales_records, unnest(['month', 'quarter', 'year']) AS grains(grain)
WHERE order_date IS NOT NULL GROUP BY ALL
