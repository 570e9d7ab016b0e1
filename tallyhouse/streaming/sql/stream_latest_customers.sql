SELECT *, count(*) OVER (PARTITION BY cst_id) AS record_count
FROM crm_cust_info WHERE cst_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC, cst_key DESC,
    cst_firstname DESC, cst_lastname DESC, cst_marital_status DESC, cst_gndr DESC) = 1
