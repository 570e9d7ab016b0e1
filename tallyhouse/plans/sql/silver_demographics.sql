-- uses: demographic_records
SELECT * REPLACE (coalesce(gender, 'Unknown') AS gender)
FROM demographic_records AS r
WHERE customer_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_number ORDER BY birth_date DESC, r.gender DESC) = 1
