-- uses: delivered_customers delivered_products delivered_sales delivered_demographics
-- uses: delivered_locations delivered_categories checked_feeds stored_row_counts
WITH unchanged AS (
    SELECT 'crm_cust_info' AS table_name, count(*) AS rows_unchanged
    FROM (FROM crm_cust_info INTERSECT ALL FROM delivered_customers)
    UNION ALL SELECT 'crm_prd_info', count(*)
    FROM (FROM crm_prd_info INTERSECT ALL FROM delivered_products)
    UNION ALL SELECT 'crm_sales_details', count(*)
    FROM (FROM crm_sales_details INTERSECT ALL
        SELECT * EXCLUDE (feed, file_name) FROM delivered_sales WHERE feed = 'sales_details')
    UNION ALL SELECT 'erp_cust_az12', count(*)
    FROM (FROM erp_cust_az12 INTERSECT ALL FROM delivered_demographics)
    UNION ALL SELECT 'erp_loc_a101', count(*)
    FROM (FROM erp_loc_a101 INTERSECT ALL FROM delivered_locations)
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*)
    FROM (FROM erp_px_cat_g1v2 INTERSECT ALL FROM delivered_categories)
)
SELECT table_name, stored_rows AS rows_stored, rows_offered AS rows_delivered, rows_unchanged,
    rows_offered - rows_unchanged AS rows_added, stored_rows - rows_unchanged AS rows_removed
FROM unchanged JOIN stored_row_counts USING (table_name) JOIN checked_feeds USING (table_name)
