-- The sales lines with an order date and a customer id.
-- uses: sales_records
SELECT *, date_trunc('month', order_date)::date AS order_month
FROM sales_records WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
