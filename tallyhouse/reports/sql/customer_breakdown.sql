-- uses: customer_report dim_customer
SELECT (grouping(country) + grouping(gender))::int AS grouping_level,
    coalesce(country, 'ALL') AS country, coalesce(gender, 'ALL') AS gender,
    count(*) AS customer_count, count(*) FILTER (order_count >= 2) AS repeat_buyers,
    sum(revenue)::bigint AS revenue
FROM dim_customer AS c JOIN customer_report USING (customer_key)
GROUP BY ROLLUP (c.country, c.gender)
HAVING count(*) > 0
