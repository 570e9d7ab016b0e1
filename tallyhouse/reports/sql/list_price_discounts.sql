-- uses: sales_records
WITH paid AS (
    SELECT product_number, year(order_date)::int AS order_year, sls_price, sls_quantity, sls_sales,
        count(*) OVER (PARTITION BY product_number, order_year, sls_price) AS lines
    FROM sales_records
    WHERE order_date IS NOT NULL AND product_number IS NOT NULL AND sls_quantity > 0 AND sls_price > 0
        AND sls_sales = sls_quantity::bigint * sls_price
), listed AS (
    SELECT *, first_value(sls_price) OVER (
        PARTITION BY product_number, order_year ORDER BY lines DESC, sls_price DESC) AS list_price
    FROM paid
)
SELECT product_number, order_year, list_price,
    if(lag(order_year) OVER years = order_year - 1, list_price - lag(list_price) OVER years, NULL)
        AS list_price_change,
    count(*) AS line_count, sum(sls_sales)::bigint AS revenue,
    count(*) FILTER (sls_price < list_price) AS discounted_lines,
    sum(sls_quantity::bigint * greatest(list_price - sls_price, 0))::bigint AS discount_amount
FROM listed GROUP BY product_number, order_year, list_price
WINDOW years AS (PARTITION BY product_number ORDER BY order_year)
