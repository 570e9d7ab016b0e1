-- uses: delivered_demographics delivered_locations delivered_categories checked_feeds
SELECT * FROM (
    SELECT 'erp_cust_az12' AS table_name, * FROM delivered_demographics
    UNION ALL BY NAME SELECT 'erp_loc_a101' AS table_name, * FROM delivered_locations
    UNION ALL BY NAME SELECT 'erp_px_cat_g1v2' AS table_name, * FROM delivered_categories
)
WHERE table_name IN (SELECT table_name FROM checked_feeds WHERE is_loadable)
