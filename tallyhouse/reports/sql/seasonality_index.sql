-- uses: enriched_sales
WITH slots AS (
    SELECT 'month' AS cycle, unnest(range(1, 13))::int AS slot
    UNION ALL SELECT 'weekday', unnest(range(1, 8))::int
), cells AS (
    SELECT category, cycle, slot,
        sum(if(slot = if(cycle = 'month', month(order_date), isodow(order_date)), revenue, 0))
            ::bigint AS revenue
    FROM enriched_sales, slots WHERE order_date IS NOT NULL GROUP BY category, cycle, slot
)
SELECT *, revenue / nullif(avg(revenue) OVER (PARTITION BY category, cycle), 0) AS seasonal_index
FROM cells
