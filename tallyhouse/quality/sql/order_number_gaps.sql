-- uses: sales_records
WITH serials AS (
    SELECT DISTINCT parts.prefix, parts.digits::decimal(38, 0) AS serial
    FROM (
        SELECT regexp_extract(order_number, '(?s)^(.*?)0*(\d{1,37})$', ['prefix', 'digits']) AS parts
        FROM sales_records
    )
    WHERE parts.digits <> ''
)
SELECT prefix, serial + 1 AS first_missing,
    lead(serial) OVER (PARTITION BY prefix ORDER BY serial) - 1 AS last_missing,
    last_missing - serial AS missing_count
FROM serials QUALIFY missing_count > 0
