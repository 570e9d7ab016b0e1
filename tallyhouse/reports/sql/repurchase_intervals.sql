-- uses: purchase_lines
WITH days AS (
    SELECT *, (order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))::int
        AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM purchase_lines)
)
SELECT customer_id, count(*) AS purchase_days, min(gap) AS min_gap, max(gap) AS max_gap,
    avg(gap) AS mean_gap, median(gap::double) AS median_gap,
    DATE '2024-12-31' - max(order_date) > max(gap) AS is_overdue
FROM days GROUP BY customer_id HAVING count(*) >= 2
