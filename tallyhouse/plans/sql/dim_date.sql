-- uses: sales_records
WITH days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::date
        AS day
    FROM (SELECT DISTINCT year(unnest([order_date, ship_date, due_date])) AS y FROM sales_records)
)
SELECT strftime(day, '%Y%m%d')::int AS date_key, day AS calendar_date, year(day)::int AS year_no,
    quarter(day)::int AS quarter_no, month(day)::int AS month_no, isoyear(day)::int AS iso_year_no,
    week(day)::int AS iso_week_no, isodow(day)::int AS weekday_no, isodow(day) > 5 AS is_weekend,
    day(day + 1) = 1 AS is_month_end
FROM days
