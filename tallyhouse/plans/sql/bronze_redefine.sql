-- The raw tables' columns, without rows.
-- uses: feed_layouts
SELECT table_name, ordinal_position::int AS column_no, column_name,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
    true AS is_nullable, 0::bigint AS row_count
FROM information_schema.columns JOIN feed_layouts USING (table_name)
