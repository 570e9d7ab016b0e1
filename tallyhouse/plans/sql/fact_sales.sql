-- uses: enriched_sales
SELECT order_number, product_number, customer_id, product_key, customer_key,
    order_date, ship_date, due_date, amount, quantity, price
FROM enriched_sales
