-- uses: enriched_sales
WITH aged AS (
    SELECT *, year(order_date) - year(birth_date)
        - (strftime(order_date, '%m%d') < strftime(birth_date, '%m%d'))::int AS age
    FROM enriched_sales WHERE order_date IS NOT NULL
), cells AS (
    SELECT if(birth_date <= order_date, age // 10 * 10, -1)::int AS age_band, category,
        count(DISTINCT customer_id) AS customer_count, count(*) AS line_count,
        sum(revenue)::bigint AS revenue
    FROM aged GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY age_band), 0) AS band_share FROM cells
