-- uses: orders_conformed
WITH days AS (
    SELECT unnest(generate_series(min(order_timestamp)::DATE, max(order_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM orders_conformed
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year_no,
    quarter(d)::INT AS quarter_no,
    month(d)::INT AS month_no, day(d)::INT AS day_no, isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week,
    isodow(d)::INT AS weekday_no, isodow(d) >= 6 AS is_weekend
FROM days
