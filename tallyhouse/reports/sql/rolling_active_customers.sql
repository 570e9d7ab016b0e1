-- uses: purchase_lines
SELECT bought_on + ago::int AS order_date,
    count(DISTINCT customer_id) FILTER (ago < 1) AS customers_1d,
    count(DISTINCT customer_id) FILTER (ago < 7) AS customers_7d,
    count(DISTINCT customer_id) AS customers_30d,
    customers_1d / customers_30d AS stickiness
FROM (SELECT DISTINCT customer_id, order_date AS bought_on FROM purchase_lines), range(30) AS r(ago)
GROUP BY order_date HAVING customers_1d > 0
