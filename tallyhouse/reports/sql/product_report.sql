-- uses: sales_records dim_product
SELECT product_number, product_name, category, cost, count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(quantity), 0)::bigint AS units,
    coalesce(sum(revenue), 0)::bigint AS revenue,
    (coalesce(sum(revenue), 0) - units * cost)::bigint AS margin
FROM dim_product LEFT JOIN sales_records USING (product_number)
GROUP BY product_number, product_name, category, cost
