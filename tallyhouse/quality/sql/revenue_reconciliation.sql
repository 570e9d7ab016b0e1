-- uses: sales_records dim_customer dim_product
SELECT CASE WHEN sls_sales > 0 THEN 'kept' WHEN revenue > 0 THEN 'derived' ELSE 'lost' END
        AS treatment,
    order_date IS NOT NULL AS is_dated, customer_key IS NOT NULL AS known_customer,
    p.product_number IS NOT NULL AS known_product, count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::bigint AS raw_amount, sum(revenue)::bigint AS revenue
FROM sales_records AS s
LEFT JOIN dim_customer ON customer_id = customer_key
LEFT JOIN dim_product AS p ON s.product_number = p.product_number
GROUP BY ALL
