-- Each feed of the extract with its line counts, and whether it can be loaded.
-- uses: checked_files
SELECT step, feed, source_system, table_name,
    count(file_name) AS files,
    coalesce(sum(data_lines - rejected_lines), 0)::bigint AS rows_offered,
    coalesce(sum(rejected_lines), 0)::bigint AS rows_rejected,
    coalesce(max(rejected_lines) <= 10, false) AS is_loadable
FROM feed_layouts LEFT JOIN checked_files USING (feed)
WHERE step IS NOT NULL
GROUP BY ALL
