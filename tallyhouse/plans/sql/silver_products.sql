-- uses: product_records
SELECT * EXCLUDE recorded_end REPLACE (coalesce(product_line, 'Unknown') AS product_line)
FROM product_records AS r
WHERE product_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_number ORDER BY start_at DESC, product_id DESC,
    category_id DESC, product_name DESC, cost DESC, r.product_line DESC, end_at DESC) = 1
