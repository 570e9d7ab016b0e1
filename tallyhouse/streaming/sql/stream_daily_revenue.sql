-- uses: sales_records
SELECT order_date, count(*) AS line_count, coalesce(sum(quantity), 0)::bigint AS units,
    sum(revenue)::bigint AS revenue
FROM sales_records WHERE order_date IS NOT NULL GROUP BY order_date
