-- uses: customer_records
SELECT * REPLACE (
    coalesce(marital_status, 'Unknown') AS marital_status, coalesce(gender, 'Unknown') AS gender)
FROM customer_records AS r
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY create_date DESC,
    customer_number DESC, first_name DESC, last_name DESC, r.marital_status DESC, r.gender DESC) = 1
