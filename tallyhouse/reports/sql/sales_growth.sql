-- uses: sales_records
WITH lines AS (
    SELECT date_trunc('month', order_date)::date AS order_month, revenue FROM sales_records
), calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::date
        AS order_month
    FROM lines
), months AS (
    SELECT order_month, coalesce(sum(revenue), 0)::bigint AS revenue
    FROM calendar LEFT JOIN lines USING (order_month) GROUP BY order_month
)
SELECT *, (sum(revenue) OVER in_time)::bigint AS running_revenue,
    (sum(revenue) OVER (PARTITION BY year(order_month) ORDER BY order_month))::bigint
        AS year_to_date,
    revenue - lag(revenue) OVER in_time AS revenue_change,
    revenue_change / nullif(lag(revenue) OVER in_time, 0) AS growth_rate,
    revenue - lag(revenue, 12) OVER in_time AS yearly_change
FROM months WINDOW in_time AS (ORDER BY order_month)
