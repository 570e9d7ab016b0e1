WITH codes AS (
    SELECT 'cst_marital_status' AS column_name, cst_marital_status AS value,
        MAP {'M': 'Married', 'S': 'Single'} AS list FROM crm_cust_info
    UNION ALL SELECT 'cst_gndr', cst_gndr,
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'} FROM crm_cust_info
    UNION ALL SELECT 'gen', gen,
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'} FROM erp_cust_az12
    UNION ALL SELECT 'prd_line', prd_line,
        MAP {'B': 'Basic', 'P': 'Plus', 'L': 'Luxury'} FROM crm_prd_info
    UNION ALL SELECT 'cntry', cntry,
        MAP {'FR': 'France', 'FRANCE': 'France', 'JP': 'Japan', 'JAPAN': 'Japan'} FROM erp_loc_a101
    UNION ALL SELECT 'maintenance', maintenance,
        MAP {'Y': 'Yes', 'YES': 'Yes', 'N': 'No', 'NO': 'No'} FROM erp_px_cat_g1v2
)
SELECT column_name, code, if(code = '', 'Unknown', list[code]) AS standard_value,
    count(*) AS row_count
FROM (SELECT *, upper(trim(coalesce(value, ''), ' ')) AS code FROM codes)
GROUP BY ALL
