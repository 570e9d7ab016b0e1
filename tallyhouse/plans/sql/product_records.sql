-- Every CRM product version cleansed, with null for unlisted codes.
SELECT nullif(trim(regexp_extract(upper(prd_key), '(?s):(.*)', 1), ' '), '') AS product_number,
    prd_id AS product_id,
    nullif(trim(split_part(upper(prd_key), ':', 1), ' '), '') AS category_id,
    nullif(trim(prd_nm, ' '), '') AS product_name,
    prd_cost AS cost,
    CASE upper(trim(prd_line, ' '))
        WHEN 'B' THEN 'Basic' WHEN 'P' THEN 'Plus' WHEN 'L' THEN 'Luxury' END AS product_line,
    prd_start_dt AS start_at,
    if(prd_end_dt < prd_start_dt, NULL, prd_end_dt) AS end_at,
    prd_end_dt AS recorded_end
FROM crm_prd_info
