-- uses: sales_records
WITH votes AS (
    SELECT order_number, order_date, count(order_date) AS votes
    FROM sales_records WHERE order_number IS NOT NULL GROUP BY ALL
), orders AS (
    SELECT order_number, first(order_date ORDER BY votes DESC, order_date) AS own_date
    FROM votes GROUP BY order_number
), around AS (
    SELECT *, lag(own_date IGNORE NULLS) OVER (ORDER BY order_number) AS earlier,
        lead(own_date IGNORE NULLS) OVER (ORDER BY order_number) AS later
    FROM orders
), dates AS (
    SELECT *, if(later - earlier BETWEEN 0 AND 7, earlier + ((later - earlier) // 2)::int, NULL) AS midway
    FROM around
)
SELECT order_number, product_number, customer_id, amount, coalesce(own_date, midway) AS recovered_date,
    CASE WHEN own_date IS NOT NULL THEN 'same_order' WHEN midway IS NOT NULL THEN 'neighbours'
         ELSE 'none' END AS basis
FROM sales_records LEFT JOIN dates USING (order_number) WHERE order_date IS NULL
