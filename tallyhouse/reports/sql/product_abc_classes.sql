-- uses: product_report
WITH ranked AS (
    SELECT product_number, revenue, row_number() OVER best_first AS rank_no,
        sum(revenue) OVER best_first AS running, sum(revenue) OVER () AS total
    FROM product_report WINDOW best_first AS (ORDER BY revenue DESC, product_number)
)
SELECT product_number, revenue, rank_no, running / nullif(total, 0) AS cumulative_share,
    CASE WHEN revenue = 0 THEN 'C'
         WHEN 100 * (running - revenue) < 80 * total THEN 'A'
         WHEN 100 * (running - revenue) < 95 * total THEN 'B'
         ELSE 'C' END AS abc_class
FROM ranked
