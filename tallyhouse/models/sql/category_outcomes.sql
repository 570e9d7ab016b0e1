-- Each category's actual revenue after the cutoff, and the flat baseline to beat.
-- uses: enriched_sales
SELECT category, make_date(2024, month, 1) AS forecast_month,
    sum(if(date_trunc('month', order_date) = make_date(2024, month, 1), revenue, 0))::bigint
        AS actual_revenue,
    sum(if(order_date BETWEEN '2023-07-01' AND '2024-06-30', revenue, 0)) / 12 AS baseline_revenue
FROM enriched_sales, range(7, 13) AS months(month)
GROUP BY category, month HAVING min(order_date) <= '2024-06-30'
