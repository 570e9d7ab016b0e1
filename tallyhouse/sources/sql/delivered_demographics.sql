-- The well-formed lines of the demographics feed, typed.
-- uses: checked_lines
SELECT f[1] AS cid, try(f[2]::date) AS bdate, f[3] AS gen
FROM checked_lines WHERE feed = 'CUST_AZ12' AND reason IS NULL
