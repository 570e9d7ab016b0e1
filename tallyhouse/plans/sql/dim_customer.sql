-- uses: silver_customers silver_demographics silver_locations
SELECT customer_id AS customer_key, customer_number, first_name, last_name, marital_status,
    if(crm.gender <> 'Unknown', crm.gender, coalesce(erp.gender, 'Unknown')) AS gender,
    birth_date, coalesce(country, 'Unknown') AS country, create_date
FROM silver_customers AS crm
LEFT JOIN silver_demographics AS erp USING (customer_number)
LEFT JOIN silver_locations USING (customer_number)
