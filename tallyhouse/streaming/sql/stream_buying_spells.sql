-- uses: purchase_lines
WITH days AS (
    SELECT customer_id, order_date, count(*) AS lines, sum(revenue) AS revenue,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM purchase_lines GROUP BY customer_id, order_date
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell
    FROM days
)
SELECT customer_id, min(order_date) AS spell_start, max(order_date) AS spell_end,
    sum(lines)::bigint AS line_count, sum(revenue)::bigint AS revenue
FROM numbered GROUP BY customer_id, spell
