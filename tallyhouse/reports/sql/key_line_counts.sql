-- The exact lines of every product and customer, which the heavy hitters estimate.
-- uses: sales_records
SELECT kind, key_value, count(*) AS lines, sum(count(*)) OVER (PARTITION BY kind) AS total_lines
FROM (
    SELECT unnest(['product', 'customer']) AS kind,
        unnest([product_number, customer_id::text]) AS key_value
    FROM sales_records
)
WHERE key_value IS NOT NULL GROUP BY kind, key_value
