-- uses: enriched_sales
SELECT country, date_trunc('month', order_date)::date AS order_month, count(*) AS line_count,
    count(days) AS shipped_lines, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(days) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(days) + 9) // 10] AS p90_days,
    count(*) FILTER (ship_date > due_date) AS late_lines,
    avg((ship_date > due_date)::int) AS late_share
FROM (SELECT *, (ship_date - order_date)::int AS days FROM enriched_sales)
WHERE order_date IS NOT NULL GROUP BY country, order_month
