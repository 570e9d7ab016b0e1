-- Every value of the raw tables as text, numbered by row, with a number to order it by if it has one.
-- uses: bronze_redefine
WITH rows AS (
    SELECT 'crm_cust_info' AS table_name, to_json(t) AS cells FROM crm_cust_info AS t
    UNION ALL SELECT 'crm_prd_info', to_json(t) FROM crm_prd_info AS t
    UNION ALL SELECT 'crm_sales_details', to_json(t) FROM crm_sales_details AS t
    UNION ALL SELECT 'erp_cust_az12', to_json(t) FROM erp_cust_az12 AS t
    UNION ALL SELECT 'erp_loc_a101', to_json(t) FROM erp_loc_a101 AS t
    UNION ALL SELECT 'erp_px_cat_g1v2', to_json(t) FROM erp_px_cat_g1v2 AS t
)
SELECT table_name, column_name, column_no, data_type, row_no, cells ->> column_name AS value,
    if(data_type IN ('int', 'bigint'), try_cast(value AS bigint), 0) AS number
FROM bronze_redefine
LEFT JOIN (SELECT *, row_number() OVER () AS row_no FROM rows) USING (table_name)
