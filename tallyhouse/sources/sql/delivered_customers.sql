-- The well-formed lines of the customer feed, typed.
-- uses: checked_lines
SELECT try(f[1]::bigint) AS cst_id, f[2] AS cst_key, f[3] AS cst_firstname, f[4] AS cst_lastname,
    f[5] AS cst_marital_status, f[6] AS cst_gndr, try(f[7]::date) AS cst_create_date
FROM checked_lines WHERE feed = 'cust_info' AND reason IS NULL
