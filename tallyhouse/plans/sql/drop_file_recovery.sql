-- uses: sales_drop_lines=realigned_drops accepted_drops
SELECT file_name, is_recovered, replace(sls_ord_num, chr(57344), ',') AS sls_ord_num,
    replace(sls_prd_key, chr(57344), ',') AS sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
    sls_due_dt, sls_sales, sls_quantity, sls_price
FROM accepted_drops JOIN (SELECT DISTINCT file_name, is_recovered FROM sales_drop_lines) USING (file_name)
