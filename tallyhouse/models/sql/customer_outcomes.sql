-- What each past buyer did before and after the cutoff.
-- uses: purchase_lines
SELECT customer_id,
    (DATE '2024-06-30' - max(order_date) FILTER (order_date <= '2024-06-30'))::int AS recency_days,
    NOT bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31') AS churned,
    sum(if(order_date BETWEEN '2024-01-01' AND '2024-06-30', revenue, 0))::bigint AS recent_revenue,
    sum(if(order_date BETWEEN '2024-07-01' AND '2024-12-31', revenue, 0))::bigint AS actual_revenue
FROM purchase_lines GROUP BY customer_id HAVING recency_days IS NOT NULL
