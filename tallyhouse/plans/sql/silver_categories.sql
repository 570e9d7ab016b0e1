-- uses: category_records
SELECT category_id, coalesce(category, 'Unknown') AS category,
    coalesce(subcategory, 'Unknown') AS subcategory, coalesce(maintenance, 'Unknown') AS maintenance
FROM category_records AS r
WHERE category_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY category_id ORDER BY r.category DESC, r.subcategory DESC, r.maintenance DESC) = 1
