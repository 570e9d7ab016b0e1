-- Every ERP category row cleansed, with null for unlisted codes.
SELECT nullif(upper(trim(id, ' ')), '') AS category_id,
    nullif(trim(cat, ' '), '') AS category,
    nullif(trim(subcat, ' '), '') AS subcategory,
    CASE WHEN upper(trim(maintenance, ' ')) IN ('Y', 'YES') THEN 'Yes'
         WHEN upper(trim(maintenance, ' ')) IN ('N', 'NO') THEN 'No' END AS maintenance
FROM erp_px_cat_g1v2
