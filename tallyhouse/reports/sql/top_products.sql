-- uses: product_report
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_number))::int
        AS rank_no,
    product_number, product_name, revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
FROM product_report QUALIFY rank_no <= 5
