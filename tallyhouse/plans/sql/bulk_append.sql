-- uses: checked_files
SELECT file_name, if(rejected_lines <= 10, 'appended', 'refused') AS status,
    data_lines, rejected_lines,
    if(rejected_lines <= 10, data_lines - rejected_lines, 0) AS rows_appended,
    (SELECT count(*) FROM crm_sales_details) + (sum(rows_appended) OVER ())::bigint AS table_rows
FROM checked_files WHERE feed = 'sales_drop'
