-- uses: basket_contents
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_number) AS orders FROM basket_contents
)
SELECT a.product_number AS product_a, b.product_number AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence_a, count(*) / b.orders AS confidence_b,
    count(*) * (SELECT count(DISTINCT order_number) FROM basket_contents) / (a.orders * b.orders)
        AS lift
FROM counted AS a JOIN counted AS b
    ON a.order_number = b.order_number AND a.product_number < b.product_number
GROUP BY product_a, product_b, orders_a, orders_b HAVING count(*) >= 3
