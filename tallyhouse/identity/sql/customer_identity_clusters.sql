-- uses: customer_records
WITH RECURSIVE links AS (
    SELECT DISTINCT one.customer_id AS a, other.customer_id AS b
    FROM customer_records AS one JOIN customer_records AS other USING (customer_number)
    WHERE one.customer_id <> other.customer_id
), reachable AS (
    SELECT customer_id, customer_id AS other FROM customer_records WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, b FROM reachable JOIN links ON other = a
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable GROUP BY customer_id
