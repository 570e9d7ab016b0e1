-- The well-formed lines of the sales feed and of the drops, typed.
-- uses: checked_lines
SELECT feed, file_name, f[1] AS sls_ord_num, f[2] AS sls_prd_key, try(f[3]::bigint) AS sls_cust_id,
    try(f[4]::int) AS sls_order_dt, try(f[5]::int) AS sls_ship_dt, try(f[6]::int) AS sls_due_dt,
    try(f[7]::int) AS sls_sales, try(f[8]::int) AS sls_quantity, try(f[9]::int) AS sls_price
FROM checked_lines WHERE feed IN ('sales_details', 'sales_drop') AND reason IS NULL
