-- The well-formed lines of the product feed, typed.
-- uses: checked_lines
SELECT try(f[1]::bigint) AS prd_id, f[2] AS prd_key, f[3] AS prd_nm, try(f[4]::int) AS prd_cost,
    f[5] AS prd_line, try(trim(f[6])::timestamp) AS prd_start_dt, try(trim(f[7])::timestamp) AS prd_end_dt
FROM checked_lines WHERE feed = 'prd_info' AND reason IS NULL
