-- uses: silver_products silver_categories
SELECT product_number, product_id AS product_key, product_name, category_id,
    coalesce(category, 'Unknown') AS category, coalesce(subcategory, 'Unknown') AS subcategory,
    coalesce(maintenance, 'Unknown') AS maintenance, cost, product_line, start_at
FROM silver_products LEFT JOIN silver_categories USING (category_id)
