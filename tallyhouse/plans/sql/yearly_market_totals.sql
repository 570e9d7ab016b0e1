-- The fact's lines, orphans and revenue by order year, country and category.
-- uses: enriched_sales
SELECT coalesce(year(order_date), 0)::int AS order_year, country, category, count(*) AS line_count,
    count(*) - count(customer_key) AS without_customer,
    count(*) - count(product_key) AS without_product, sum(revenue)::bigint AS revenue
FROM enriched_sales GROUP BY ALL
