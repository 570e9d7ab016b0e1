-- Each order's distinct products.
-- uses: sales_records
SELECT DISTINCT order_number, product_number FROM sales_records
WHERE order_number IS NOT NULL AND product_number IS NOT NULL
