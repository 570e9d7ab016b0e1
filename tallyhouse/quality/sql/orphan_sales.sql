-- uses: sales_records dim_customer dim_product
SELECT order_number, s.product_number, customer_id, sls_order_dt, sls_sales,
    customer_key IS NULL AS missing_customer, p.product_number IS NULL AS missing_product
FROM sales_records AS s
LEFT JOIN dim_customer ON customer_id = customer_key
LEFT JOIN dim_product AS p ON s.product_number = p.product_number
WHERE missing_customer OR missing_product
