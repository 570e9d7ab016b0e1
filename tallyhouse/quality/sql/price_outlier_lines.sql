-- uses: sales_records
SELECT order_number, product_number, customer_id, sls_price AS price,
    median(sls_price::double) OVER (PARTITION BY product_number) AS median_price
FROM sales_records WHERE product_number IS NOT NULL AND sls_price > 0
QUALIFY sls_price > 3 * median_price OR 3.0 * sls_price < median_price
