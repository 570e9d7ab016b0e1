-- Every sales line with the attributes of its customer and its product.
-- uses: sales_records dim_customer dim_product
SELECT * REPLACE (
    coalesce(gender, 'Unknown') AS gender,
    coalesce(country, 'Unknown') AS country,
    coalesce(category, 'Unknown') AS category)
FROM sales_records
LEFT JOIN dim_product USING (product_number)
LEFT JOIN dim_customer ON customer_id = customer_key
