-- uses: checked_feeds stored_row_counts
SELECT table_name,
    CASE WHEN files = 0 THEN 'missing'
         WHEN NOT is_loadable THEN 'too_many_rejects'
         WHEN 2 * rows_offered < stored_rows THEN 'too_few_rows'
         ELSE 'replaced' END AS outcome,
    stored_rows AS rows_before, rows_offered, rows_rejected,
    if(outcome = 'replaced', rows_offered, stored_rows) AS rows_after
FROM checked_feeds JOIN stored_row_counts USING (table_name)
