-- The well-formed lines of the dropped files that are within the reject limit.
-- uses: delivered_sales checked_files
SELECT * EXCLUDE (feed, data_lines, rejected_lines)
FROM delivered_sales JOIN checked_files USING (feed, file_name)
WHERE feed = 'sales_drop' AND rejected_lines <= 10
