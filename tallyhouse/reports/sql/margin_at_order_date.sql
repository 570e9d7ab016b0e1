-- uses: sales_records product_version_ranges
SELECT s.product_number, year(order_date)::int AS order_year, count(*) AS line_count,
    sum(revenue)::bigint AS revenue, count(quantity::bigint * cost) AS costed_lines,
    coalesce(sum(quantity::bigint * cost), 0)::bigint AS total_cost,
    coalesce(sum(revenue - quantity::bigint * cost), 0)::bigint AS margin
FROM sales_records AS s LEFT JOIN product_version_ranges AS v
    ON v.product_number = s.product_number AND valid_from::date <= order_date
    AND order_date < coalesce(valid_to::date, DATE 'infinity')
WHERE order_date IS NOT NULL AND s.product_number IS NOT NULL
GROUP BY ALL
