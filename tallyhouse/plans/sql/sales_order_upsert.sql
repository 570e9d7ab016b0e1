-- uses: accepted_drops
SELECT * EXCLUDE (file_name, arrived_at), file_name AS source_file
FROM (SELECT * FROM main.crm_sales_details UNION ALL BY NAME SELECT * FROM accepted_drops)
QUALIFY coalesce(trim(sls_ord_num, ' '), '') = '' OR rank() OVER (
    PARTITION BY upper(trim(sls_ord_num, ' ')) ORDER BY arrived_at DESC, file_name DESC) = 1
