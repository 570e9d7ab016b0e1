-- uses: sales_records silver_customers
SELECT customer_id AS customer_key, count(DISTINCT order_number) AS order_count,
    count(DISTINCT product_number) AS product_count, coalesce(sum(quantity), 0)::bigint AS units,
    coalesce(sum(revenue), 0)::bigint AS revenue,
    sum(revenue) / nullif(order_count, 0) AS avg_order_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    (DATE '2024-12-31' - last_order_date)::int AS days_since_last
FROM silver_customers LEFT JOIN sales_records USING (customer_id)
GROUP BY customer_id
