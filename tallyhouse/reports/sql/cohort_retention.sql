-- uses: purchase_lines
WITH cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM purchase_lines GROUP BY customer_id
), cells AS (
    SELECT cohort_month, datediff('month', cohort_month, order_month)::int AS months_since,
        cohort_size, count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT customer_id) / cohort_size AS retention, sum(revenue)::bigint AS revenue
    FROM purchase_lines JOIN cohorts USING (customer_id)
    GROUP BY cohort_month, months_since, cohort_size
)
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::bigint
    AS cumulative_revenue
FROM cells
