-- Each feed with its load step, system, table and column types. Drops have no step.
SELECT * FROM (VALUES
    (1, 'cust_info', 'CRM', 'crm_cust_info',
        ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
    (2, 'prd_info', 'CRM', 'crm_prd_info',
        ['bigint', 'text', 'text', 'int', 'text', 'timestamp', 'timestamp']),
    (3, 'sales_details', 'CRM', 'crm_sales_details',
        ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
    (4, 'CUST_AZ12', 'ERP', 'erp_cust_az12', ['text', 'date', 'text']),
    (5, 'LOC_A101', 'ERP', 'erp_loc_a101', ['text', 'text']),
    (6, 'PX_CAT_G1V2', 'ERP', 'erp_px_cat_g1v2', ['text', 'text', 'text', 'text']),
    (NULL, 'sales_drop', 'CRM', NULL,
        ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int'])
) AS layouts (step, feed, source_system, table_name, types)
