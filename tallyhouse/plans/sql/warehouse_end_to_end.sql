-- Here the raw tables stand for what the extract delivers.
-- uses: crm_cust_info=delivered_customers crm_prd_info=delivered_products
-- uses: crm_sales_details=bronze_sales erp_cust_az12=delivered_demographics
-- uses: erp_loc_a101=delivered_locations erp_px_cat_g1v2=delivered_categories
-- uses: enriched_sales
SELECT date_trunc('month', order_date)::date AS order_month, country, category,
    count(*) AS line_count, count(DISTINCT order_number) AS order_count,
    coalesce(sum(quantity), 0)::bigint AS units, sum(revenue)::bigint AS revenue
FROM enriched_sales
WHERE order_date IS NOT NULL AND (SELECT bool_and(is_loadable) FROM checked_feeds)
GROUP BY ALL
