-- uses: delivered_customers
WITH current AS (
    SELECT * FROM (
        SELECT false AS is_new, * FROM crm_cust_info
        UNION ALL SELECT true, * FROM delivered_customers
    )
    WHERE cst_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_new, cst_id ORDER BY cst_create_date DESC,
        cst_key DESC, cst_firstname DESC, cst_lastname DESC, cst_marital_status DESC,
        cst_gndr DESC) = 1
), unchanged AS (
    SELECT * EXCLUDE is_new FROM current WHERE is_new
    INTERSECT SELECT * EXCLUDE is_new FROM current WHERE NOT is_new
)
SELECT * EXCLUDE is_new,
    CASE WHEN NOT is_new THEN 'deleted'
         WHEN count(*) OVER (PARTITION BY cst_id) = 1 THEN 'inserted'
         WHEN cst_id IN (SELECT cst_id FROM unchanged) THEN 'unchanged'
         ELSE 'updated' END AS action
FROM current
QUALIFY is_new = max(is_new) OVER (PARTITION BY cst_id)
