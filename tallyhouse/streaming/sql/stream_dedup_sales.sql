-- uses: delivered_sales
SELECT DISTINCT * EXCLUDE (feed, file_name) REPLACE (
    nullif(upper(trim(sls_ord_num, ' ')), '') AS sls_ord_num,
    nullif(upper(trim(sls_prd_key, ' ')), '') AS sls_prd_key)
FROM delivered_sales WHERE feed = 'sales_drop'
