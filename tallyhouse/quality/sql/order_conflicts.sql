-- uses: sales_records
SELECT order_number, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_date) AS date_count,
    count(*) - count(DISTINCT (product_number, customer_id, sls_order_dt, sls_ship_dt, sls_due_dt,
        sls_sales, sls_quantity, sls_price)) AS surplus_lines
FROM sales_records WHERE order_number IS NOT NULL
GROUP BY order_number
HAVING customer_count > 1 OR date_count > 1 OR surplus_lines > 0
