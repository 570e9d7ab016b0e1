-- Each buyer's recency, orders and revenue at the snapshot date.
-- uses: purchase_lines
SELECT customer_id, (DATE '2024-12-31' - max(order_date))::int AS recency_days,
    count(DISTINCT order_number) AS order_count, sum(revenue)::bigint AS revenue
FROM purchase_lines WHERE order_date <= DATE '2024-12-31' GROUP BY customer_id
