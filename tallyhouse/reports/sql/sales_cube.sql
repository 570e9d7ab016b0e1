-- uses: enriched_sales
SELECT grouping(s.order_year, s.country, s.category)::int AS rolled_up,
    coalesce(s.order_year, 'ALL') AS order_year, coalesce(s.country, 'ALL') AS country,
    coalesce(s.category, 'ALL') AS category, count(*) AS line_count,
    sum(revenue)::bigint AS revenue, count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, coalesce(year(order_date)::text, 'Unknown') AS order_year FROM enriched_sales) AS s
GROUP BY CUBE (s.order_year, s.country, s.category)
HAVING count(*) > 0
