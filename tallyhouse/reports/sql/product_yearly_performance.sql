-- uses: sales_records
WITH years AS (
    SELECT product_number, year(order_date)::int AS order_year, sum(revenue)::bigint AS revenue
    FROM sales_records WHERE order_date IS NOT NULL AND product_number IS NOT NULL GROUP BY ALL
)
SELECT y.*, coalesce(earlier.revenue, 0) AS previous_revenue,
    y.revenue - previous_revenue AS revenue_change,
    avg(y.revenue) OVER (PARTITION BY y.product_number) AS average_revenue,
    rank() OVER (PARTITION BY y.order_year ORDER BY y.revenue DESC) AS rank_in_year
FROM years AS y LEFT JOIN years AS earlier
    ON earlier.product_number = y.product_number AND earlier.order_year = y.order_year - 1
