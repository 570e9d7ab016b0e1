-- Every sales line with its raw columns, its cleansed ones and its revenue.
WITH decoded AS (
    SELECT *,
        list_transform([sls_order_dt, sls_ship_dt, sls_due_dt], lambda n:
            if(n BETWEEN 10000000 AND 99999999, try_strptime(n::text, '%Y%m%d')::date, NULL)
        ) AS dates
    FROM crm_sales_details
)
SELECT * EXCLUDE dates,
    nullif(upper(trim(sls_ord_num, ' ')), '') AS order_number,
    nullif(upper(trim(sls_prd_key, ' ')), '') AS product_number,
    sls_cust_id AS customer_id,
    dates[1] AS order_date,
    if(dates[2] < dates[1], NULL, dates[2]) AS ship_date,
    if(dates[3] < dates[1], NULL, dates[3]) AS due_date,
    CASE WHEN sls_sales > 0 THEN sls_sales
         WHEN sls_quantity > 0 AND sls_price > 0 THEN sls_quantity::bigint * sls_price
         END AS amount,
    if(sls_quantity > 0, sls_quantity, NULL) AS quantity,
    CASE WHEN sls_price > 0 THEN sls_price
         WHEN sls_sales > 0 AND sls_quantity > 0 THEN 0.01 *
             ((200 * sls_sales::bigint + sls_quantity) // (2 * sls_quantity::bigint))
         END::decimal(12, 2) AS price,
    coalesce(amount, 0) AS revenue
FROM decoded
