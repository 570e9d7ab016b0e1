-- uses: sales_records
SELECT order_number,
    if(count(DISTINCT customer_id) = 1, any_value(customer_id), NULL) AS customer_id,
    min(order_date) AS order_date, count(*) AS line_count,
    coalesce(sum(quantity), 0)::bigint AS units, sum(revenue)::bigint AS revenue,
    CASE count(ship_date) WHEN count(*) THEN 'shipped' WHEN 0 THEN 'open' ELSE 'partial' END
        AS status,
    if(status = 'shipped', max(ship_date), NULL) AS completed_date,
    count(*) FILTER (ship_date > due_date) AS late_lines
FROM sales_records WHERE order_number IS NOT NULL GROUP BY order_number
