-- uses: sales_records
SELECT order_number, product_number, customer_id, order_date, ship_date, due_date,
    amount, quantity, price
FROM sales_records
