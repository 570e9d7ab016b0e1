-- uses: enriched_sales
SELECT coalesce(year(order_date), 0)::int AS order_year, order_number, order_date, customer_id,
    last_name, gender, country, product_number, product_name, category, quantity, amount
FROM enriched_sales
