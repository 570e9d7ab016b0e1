-- uses: accepted_drops
WITH lines AS (
    SELECT *,
        if(sls_order_dt BETWEEN 10000000 AND 99999999,
            try_strptime(sls_order_dt::text, '%Y%m%d')::date, NULL) AS order_date,
        CASE WHEN sls_sales > 0 THEN sls_sales
             WHEN sls_quantity > 0 AND sls_price > 0 THEN sls_quantity::bigint * sls_price
             ELSE 0 END AS revenue
    FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM accepted_drops)
)
SELECT sls_cust_id AS customer_id, count(*) AS line_count, count(file_name) AS new_lines,
    sum(revenue)::bigint AS revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM lines WHERE sls_cust_id IS NOT NULL GROUP BY ALL
