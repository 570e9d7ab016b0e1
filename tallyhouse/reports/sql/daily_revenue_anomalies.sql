-- uses: enriched_sales
WITH daily AS (
    SELECT country, order_date, sum(revenue)::bigint AS revenue
    FROM enriched_sales WHERE order_date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT DISTINCT country, order_date + ahead::int AS sales_date FROM daily, range(29) AS r(ahead)
), windows AS (
    SELECT country, sales_date, ago, coalesce(revenue, 0) AS amount
    FROM (SELECT *, sales_date - ago::int AS order_date FROM days, range(29) AS r(ago))
    LEFT JOIN daily USING (country, order_date)
)
SELECT country, sales_date, max(amount) FILTER (ago = 0) AS revenue,
    avg(amount) FILTER (ago > 0) AS baseline_mean,
    stddev_samp(amount) FILTER (ago > 0) AS baseline_sd,
    baseline_sd > 0 AND abs(revenue - baseline_mean) > 3 * baseline_sd AS is_anomaly
FROM windows GROUP BY country, sales_date
