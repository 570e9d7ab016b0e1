-- uses: raw_cells
WITH counts AS (
    SELECT table_name, column_name, number, value, count(row_no) AS n,
        if(data_type = 'timestamp_ntz', left(value, 19), value) AS shown
    FROM raw_cells GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::bigint AS row_count,
    sum(if(value IS NULL, n, 0))::bigint AS null_count, count(value) AS distinct_count,
    any_value(shown ORDER BY number, value) AS min_value,
    any_value(shown ORDER BY number DESC, value DESC) AS max_value,
    any_value(shown ORDER BY n DESC, number, value) AS top_value,
    max(if(value IS NULL, 0, n)) AS top_count
FROM counts GROUP BY ALL
