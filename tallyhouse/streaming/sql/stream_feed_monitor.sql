-- uses: checked_lines
WITH files AS (
    SELECT arrived_at::date AS arrival_date, count(*) FILTER (line_no = 1) AS file_count
    FROM sales_drop_lines GROUP BY ALL
), lines AS (
    SELECT arrived_at::date AS arrival_date, line_text, reason,
        if(reason IS NULL AND try_cast(f[4] AS int) BETWEEN 10000000 AND 99999999,
            arrival_date - try_strptime(try_cast(f[4] AS int)::text, '%Y%m%d')::date, NULL) AS delay
    FROM checked_lines WHERE feed = 'sales_drop'
)
SELECT arrival_date, file_count, count(line_text) AS data_lines, count(reason) AS malformed_lines,
    count(line_text) - count(reason) - count(delay) AS undated_lines,
    count(*) FILTER (delay > 7) AS late_lines, max(delay)::int AS max_delay_days
FROM files LEFT JOIN lines USING (arrival_date) GROUP BY ALL
