-- The raw sales with the second half of 2024 taken from the extract, if that has a sales feed.
-- uses: delivered_sales
SELECT * EXCLUDE (feed, file_name)
FROM (
    SELECT * FROM main.crm_sales_details
    UNION ALL BY NAME SELECT * FROM delivered_sales WHERE feed = 'sales_details'
)
WHERE (feed IS NOT NULL) = coalesce(sls_order_dt BETWEEN 20240701 AND 20241231
    AND try_strptime(sls_order_dt::text, '%Y%m%d') IS NOT NULL
    AND EXISTS (FROM extract_lines WHERE feed = 'sales_details'), false)
