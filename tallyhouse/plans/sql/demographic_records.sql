-- Every ERP demographics row cleansed, with null for unlisted codes.
SELECT nullif(replace(regexp_replace(upper(trim(cid, ' ')), '^ERP', ''), '_', ''), '')
        AS customer_number,
    if(bdate BETWEEN DATE '1900-01-01' AND DATE '2024-12-31', bdate, NULL) AS birth_date,
    CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' END AS gender
FROM erp_cust_az12
