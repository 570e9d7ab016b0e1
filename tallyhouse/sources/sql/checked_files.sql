-- Every archived file with its numbers of data lines and malformed lines.
-- uses: checked_lines
SELECT feed, file_name, files.arrived_at,
    count(line_text) AS data_lines, count(reason) AS rejected_lines
FROM (
    SELECT DISTINCT feed, file_name, NULL AS arrived_at FROM extract_lines
    UNION ALL
    SELECT 'sales_drop', file_name, min(arrived_at) FROM sales_drop_lines GROUP BY file_name
) AS files
LEFT JOIN checked_lines USING (feed, file_name)
GROUP BY ALL
