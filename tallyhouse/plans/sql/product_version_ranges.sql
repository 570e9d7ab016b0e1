-- uses: product_records
WITH versions AS (
    SELECT * FROM product_records WHERE product_number IS NOT NULL AND start_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_number, start_at
        ORDER BY product_id DESC, cost DESC, recorded_end DESC) = 1
)
SELECT product_number, (row_number() OVER in_time)::int AS version_no, product_id, cost,
    start_at AS valid_from, lead(start_at) OVER in_time AS valid_to,
    CASE WHEN recorded_end::date < valid_from::date THEN 'reversed'
         WHEN valid_to IS NULL THEN 'ok'
         WHEN recorded_end IS NULL THEN 'missing'
         WHEN recorded_end::date >= valid_to::date THEN 'overlap'
         WHEN recorded_end::date + 1 < valid_to::date THEN 'gap'
         ELSE 'ok' END AS end_check
FROM versions
WINDOW in_time AS (PARTITION BY product_number ORDER BY start_at)
