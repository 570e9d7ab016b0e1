-- uses: enriched_sales
SELECT date_trunc('week', order_date)::date AS week_start, country, category,
    count(*) AS line_count, sum(revenue)::bigint AS revenue
FROM enriched_sales WHERE order_date IS NOT NULL GROUP BY ALL
