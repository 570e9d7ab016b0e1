-- uses: enriched_sales
WITH centered AS (
    SELECT category, product_number, year(order_date) AS order_year,
        min(sls_price) OVER cell < max(sls_price) OVER cell AS is_varied,
        ln(sls_price) - avg(ln(sls_price)) OVER cell AS x,
        ln(sls_quantity) - avg(ln(sls_quantity)) OVER cell AS y
    FROM enriched_sales
    WHERE order_date IS NOT NULL AND product_number IS NOT NULL AND sls_quantity > 0
        AND sls_price > 0 AND sls_sales = sls_quantity::bigint * sls_price
    WINDOW cell AS (PARTITION BY product_number, year(order_date))
)
SELECT category, count(*) AS line_count,
    count(DISTINCT (product_number, order_year)) FILTER (is_varied) AS varied_cells,
    if(varied_cells > 0, sum(x * y) / nullif(sum(x * x), 0), NULL) AS elasticity
FROM centered GROUP BY category
