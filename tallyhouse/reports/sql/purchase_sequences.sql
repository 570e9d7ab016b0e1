-- uses: purchase_lines
WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, product_number, order_date
    FROM purchase_lines WHERE product_number IS NOT NULL
), customers AS (
    SELECT count(DISTINCT customer_id) AS n FROM bought
), followers AS (
    SELECT customer_id, [product_number] AS chain, min(order_date) AS reached,
        count(*) OVER (PARTITION BY product_number) AS customer_count, 0::bigint AS starters
    FROM bought GROUP BY customer_id, product_number
    UNION ALL
    SELECT customer_id, list_append(chain, product_number), min(order_date),
        count(*) OVER (PARTITION BY chain, product_number), customer_count
    FROM followers JOIN bought USING (customer_id)
    WHERE order_date > reached AND customer_count >= (SELECT greatest(10, n / 1000) FROM customers)
    GROUP BY customer_id, chain, product_number, customer_count
)
SELECT DISTINCT array_to_string(chain, ',') AS products, len(chain)::int AS sequence_length,
    customer_count, customer_count / n AS support, customer_count / starters AS confidence
FROM followers, customers
WHERE len(chain) >= 2 AND customer_count >= greatest(10, n / 1000)
