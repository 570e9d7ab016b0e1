-- All order values of each year in rising order, which the estimated quantiles are ranked in.
-- uses: sales_records
SELECT order_year, list(order_value ORDER BY order_value) AS order_values
FROM (
    SELECT year(min(order_date)) AS order_year, sum(revenue) AS order_value
    FROM sales_records WHERE order_date IS NOT NULL AND order_number IS NOT NULL
    GROUP BY order_number
)
GROUP BY order_year
