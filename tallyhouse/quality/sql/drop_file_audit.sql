-- uses: checked_files
WITH contents AS (
    SELECT file_name, list(line_text ORDER BY line_text) AS content
    FROM checked_lines WHERE feed = 'sales_drop' GROUP BY file_name
)
SELECT file_name, files.arrived_at, data_lines,
    lower(regexp_replace(line_text, '[^A-Za-z,]', '', 'g')) = 'slsordnum,slsprdkey,slscustid,'
        || 'slsorderdt,slsshipdt,slsduedt,slssales,slsquantity,slsprice' AS header_ok,
    if(data_lines = 0, NULL, nullif(first(file_name) OVER copies, file_name)) AS copy_of
FROM checked_files AS files
JOIN sales_drop_lines USING (file_name)
LEFT JOIN contents USING (file_name)
WHERE feed = 'sales_drop' AND line_no = 1
WINDOW copies AS (PARTITION BY content ORDER BY files.arrived_at, file_name)
