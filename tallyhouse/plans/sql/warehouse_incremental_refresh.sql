-- The same totals twice: from the raw tables, and from what the sound feeds make of them.
-- uses: checked_feeds restated_sales delivered_customers delivered_products
-- uses: delivered_demographics delivered_locations delivered_categories
SELECT 'before' AS phase, * FROM {yearly_market_totals}
UNION ALL
SELECT 'after', * FROM (
    WITH sound AS (SELECT table_name FROM checked_feeds WHERE is_loadable),
    crm_cust_info AS (
        FROM main.crm_cust_info WHERE 'crm_cust_info' NOT IN (FROM sound)
        UNION ALL FROM delivered_customers WHERE 'crm_cust_info' IN (FROM sound)),
    crm_prd_info AS (
        FROM main.crm_prd_info WHERE 'crm_prd_info' NOT IN (FROM sound)
        UNION ALL FROM delivered_products WHERE 'crm_prd_info' IN (FROM sound)),
    crm_sales_details AS (
        FROM main.crm_sales_details WHERE 'crm_sales_details' NOT IN (FROM sound)
        UNION ALL FROM restated_sales WHERE 'crm_sales_details' IN (FROM sound)),
    erp_cust_az12 AS (
        FROM main.erp_cust_az12 WHERE 'erp_cust_az12' NOT IN (FROM sound)
        UNION ALL FROM delivered_demographics WHERE 'erp_cust_az12' IN (FROM sound)),
    erp_loc_a101 AS (
        FROM main.erp_loc_a101 WHERE 'erp_loc_a101' NOT IN (FROM sound)
        UNION ALL FROM delivered_locations WHERE 'erp_loc_a101' IN (FROM sound)),
    erp_px_cat_g1v2 AS (
        FROM main.erp_px_cat_g1v2 WHERE 'erp_px_cat_g1v2' NOT IN (FROM sound)
        UNION ALL FROM delivered_categories WHERE 'erp_px_cat_g1v2' IN (FROM sound))
    FROM {yearly_market_totals}
)
