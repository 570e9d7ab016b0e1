-- Every archived data line with its fields and, if it is malformed, the reason.
-- uses: feed_layouts
WITH archived AS (
    SELECT feed, file_name, NULL AS arrived_at, line_no, line_text FROM extract_lines
    UNION ALL
    SELECT 'sales_drop', file_name, arrived_at, line_no, line_text FROM sales_drop_lines
), lines AS (
    SELECT *, string_split(line_text, ',') AS fields
    FROM (SELECT * REPLACE (regexp_replace(line_text, '\r$', '') AS line_text) FROM archived)
    JOIN feed_layouts USING (feed)
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), fields AS (
    SELECT feed, file_name, line_no, unnest(fields) AS field, unnest(types) AS type FROM lines
), faults AS (
    SELECT feed, file_name, line_no,
        bool_or(field <> '' AND NOT CASE type
            WHEN 'int' THEN value SIMILAR TO '[+-]?\d+' AND try_cast(value AS int) IS NOT NULL
            WHEN 'bigint' THEN value SIMILAR TO '[+-]?\d+' AND try_cast(value AS bigint) IS NOT NULL
            WHEN 'date' THEN value SIMILAR TO '\d{4}-\d\d-\d\d' AND starts_with_day
            WHEN 'timestamp' THEN starts_with_day
                AND value SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?)?'
            ELSE true END) AS bad_value,
        bool_or(type = 'text' AND length(field) > 50) AS too_long
    FROM (
        SELECT *, trim(field, ' ') AS value,
            coalesce(year(try_cast(left(value, 10) AS date)) > 0, false) AS starts_with_day
        FROM fields
    )
    GROUP BY ALL
)
SELECT feed, file_name, arrived_at, line_text,
    list_transform(fields, lambda field: nullif(field, '')) AS f,
    CASE WHEN len(fields) <> len(types) THEN 'field_count'
         WHEN bad_value THEN 'bad_value'
         WHEN too_long THEN 'too_long' END AS reason
FROM lines JOIN faults USING (feed, file_name, line_no)
