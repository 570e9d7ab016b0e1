-- Every ERP location row cleansed, with null for a blank country.
SELECT nullif(replace(regexp_replace(upper(trim(cid, ' ')), '^ERP', ''), '_', ''), '')
        AS customer_number,
    CASE WHEN upper(trim(cntry, ' ')) IN ('FR', 'FRANCE') THEN 'France'
         WHEN upper(trim(cntry, ' ')) IN ('JP', 'JAPAN') THEN 'Japan'
         ELSE nullif(trim(cntry, ' '), '') END AS country
FROM erp_loc_a101
