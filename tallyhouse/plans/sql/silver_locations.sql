-- uses: location_records
SELECT customer_number, coalesce(max(country), 'Unknown') AS country
FROM location_records WHERE customer_number IS NOT NULL GROUP BY customer_number
