-- uses: raw_cells stored_row_counts
WITH failures AS (
    UNPIVOT (
        SELECT table_name,
            count(row_no) FILTER (column_no = 1 AND value IS NULL) AS null_key,
            count(DISTINCT row_no) FILTER (value <> trim(value, ' ')) AS padding,
            if(table_name = 'crm_sales_details', NULL,
                count(value) FILTER (column_no = 1) - count(DISTINCT value) FILTER (column_no = 1)
            ) AS repeated_key
        FROM raw_cells GROUP BY table_name
    ) ON null_key, padding, repeated_key INTO NAME check_name VALUE rows_failed
    UNION ALL
    SELECT 'crm_sales_details', 'invalid_date', count(DISTINCT row_no) FROM raw_cells
    WHERE column_name IN ('sls_order_dt', 'sls_ship_dt', 'sls_due_dt')
        AND NOT (value SIMILAR TO '\d{8}' AND try_strptime(value, '%Y%m%d') IS NOT NULL)
        AND value IS NOT NULL
    UNION ALL
    SELECT 'crm_prd_info', 'invalid_date', count(*) FROM crm_prd_info
    WHERE prd_end_dt < prd_start_dt
    UNION ALL
    SELECT 'erp_cust_az12', 'invalid_date', count(*) FROM erp_cust_az12
    WHERE bdate NOT BETWEEN DATE '1900-01-01' AND DATE '2024-12-31'
    UNION ALL
    SELECT 'crm_sales_details', 'amount_mismatch', count(*) FROM crm_sales_details
    WHERE sls_sales <> sls_quantity::bigint * sls_price
)
SELECT table_name, check_name, stored_rows AS rows_checked, rows_failed
FROM failures JOIN stored_row_counts USING (table_name)
