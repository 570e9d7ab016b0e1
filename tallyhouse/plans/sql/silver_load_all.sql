-- uses: customer_records product_records demographic_records location_records category_records
-- uses: feed_layouts
SELECT table_name, count(is_row) AS rows_read, count(is_row) - count(key) AS rows_without_key,
    count(key) - count(DISTINCT key) AS rows_superseded, count(DISTINCT key) AS rows_written
FROM feed_layouts LEFT JOIN (
    SELECT 'crm_cust_info' AS table_name, true AS is_row, customer_id::text AS key
    FROM customer_records
    UNION ALL SELECT 'crm_prd_info', true, product_number FROM product_records
    UNION ALL SELECT 'crm_sales_details', true, (row_number() OVER ())::text FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', true, customer_number FROM demographic_records
    UNION ALL SELECT 'erp_loc_a101', true, customer_number FROM location_records
    UNION ALL SELECT 'erp_px_cat_g1v2', true, category_id FROM category_records
) USING (table_name)
WHERE step IS NOT NULL
GROUP BY table_name
