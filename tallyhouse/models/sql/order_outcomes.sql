-- Whether each order placed after the cutoff shipped late.
-- uses: sales_records
SELECT order_number, min(order_date) AS order_date, bool_or(ship_date > due_date) AS is_late
FROM sales_records AS s
WHERE order_number IS NOT NULL AND ship_date >= s.order_date AND due_date >= s.order_date
GROUP BY order_number HAVING min(s.order_date) > '2024-06-30'
