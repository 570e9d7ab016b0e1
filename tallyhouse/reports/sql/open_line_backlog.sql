-- uses: sales_records
WITH lines AS (
    SELECT order_date, coalesce(ship_date, DATE 'infinity') AS closed_on, due_date,
        count(*) AS n, sum(revenue) AS revenue
    FROM sales_records
    WHERE order_date IS NOT NULL AND (sls_ship_dt IS NULL OR ship_date IS NOT NULL) GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(order_date), DATE '2024-12-31', INTERVAL 1 DAY))::date
        AS backlog_date
    FROM lines
)
SELECT backlog_date, coalesce(sum(n), 0)::bigint AS open_lines,
    coalesce(sum(revenue), 0)::bigint AS open_revenue,
    coalesce(sum(n) FILTER (due_date < backlog_date), 0)::bigint AS overdue_lines
FROM calendar LEFT JOIN lines ON order_date <= backlog_date AND backlog_date < closed_on
GROUP BY backlog_date
