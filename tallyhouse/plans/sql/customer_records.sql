-- Every CRM customer record cleansed, with null for unlisted codes.
SELECT cst_id AS customer_id,
    nullif(replace(regexp_replace(upper(trim(cst_key, ' ')), '^ERP', ''), '_', ''), '')
        AS customer_number,
    nullif(trim(cst_firstname, ' '), '') AS first_name,
    nullif(trim(cst_lastname, ' '), '') AS last_name,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' END
        AS marital_status,
    CASE WHEN upper(trim(cst_gndr, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim(cst_gndr, ' ')) IN ('M', 'MALE') THEN 'Male' END AS gender,
    cst_create_date AS create_date
FROM crm_cust_info
