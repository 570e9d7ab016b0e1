-- uses: fact_sales
SELECT 'fact_sales' AS table_name, coalesce(year(order_date), 0)::int AS order_year,
    count(*) AS row_count, count(*) - count(customer_key) AS without_customer,
    count(*) - count(product_key) AS without_product, coalesce(sum(amount), 0)::bigint AS revenue
FROM fact_sales GROUP BY order_year
UNION ALL SELECT 'dim_customer', 0, count(*), 0, 0, 0 FROM dim_customer
UNION ALL SELECT 'dim_product', 0, count(*), 0, 0, 0 FROM dim_product
