-- The well-formed lines of the location feed.
-- uses: checked_lines
SELECT f[1] AS cid, f[2] AS cntry
FROM checked_lines WHERE feed = 'LOC_A101' AND reason IS NULL
