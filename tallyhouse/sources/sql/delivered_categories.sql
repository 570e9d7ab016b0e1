-- The well-formed lines of the category feed.
-- uses: checked_lines
SELECT f[1] AS id, f[2] AS cat, f[3] AS subcat, f[4] AS maintenance
FROM checked_lines WHERE feed = 'PX_CAT_G1V2' AND reason IS NULL
