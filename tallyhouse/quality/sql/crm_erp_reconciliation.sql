-- uses: customer_records demographic_records location_records
WITH contradicted AS (
    SELECT customer_number
    FROM customer_records AS crm JOIN demographic_records AS erp USING (customer_number)
    WHERE crm.gender <> erp.gender
)
SELECT * FROM (
    SELECT customer_number, count(*) FILTER (source = 1) AS crm_rows,
        count(*) FILTER (source = 2) AS demographic_rows,
        count(*) FILTER (source = 3) AS location_rows,
        customer_number IN (SELECT * FROM contradicted) AS gender_conflict
    FROM (
        SELECT customer_number, 1 AS source FROM customer_records
        UNION ALL SELECT customer_number, 2 FROM demographic_records
        UNION ALL SELECT customer_number, 3 FROM location_records
    )
    WHERE customer_number IS NOT NULL GROUP BY customer_number
)
WHERE gender_conflict OR (crm_rows, demographic_rows, location_rows) <> (1, 1, 1)
