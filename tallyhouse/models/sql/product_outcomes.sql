-- Which products each customer bought up to the cutoff, and after it.
-- uses: purchase_lines
SELECT DISTINCT customer_id, product_number, order_date > '2024-06-30' AS is_later
FROM purchase_lines WHERE product_number IS NOT NULL
