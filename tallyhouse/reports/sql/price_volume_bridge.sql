-- uses: enriched_sales
WITH sold AS (
    SELECT category, product_number, year(order_date)::int AS order_year,
        sum(quantity) AS u1, sum(revenue) AS r1
    FROM enriched_sales
    WHERE order_date IS NOT NULL AND quantity > 0 AND product_number IS NOT NULL GROUP BY ALL
), sold_before AS (
    SELECT category, product_number, order_year + 1 AS order_year, u1 AS u0, r1 AS r0 FROM sold
)
SELECT category, order_year,
    coalesce(sum(r0), 0)::bigint AS previous_revenue, coalesce(sum(r1), 0)::bigint AS revenue,
    coalesce(sum(r1) FILTER (u0 IS NULL), 0)::bigint AS gained_effect,
    coalesce(-sum(r0) FILTER (u1 IS NULL), 0)::bigint AS lost_effect,
    coalesce(sum(sign(u1 - u0) * (abs(u1 - u0) * r0 // u0)), 0)::bigint AS volume_effect,
    coalesce(sum(r1 - r0), 0)::bigint - volume_effect AS price_effect
FROM sold FULL JOIN sold_before USING (category, product_number, order_year)
WHERE order_year IN (SELECT order_year FROM sold)
GROUP BY category, order_year
