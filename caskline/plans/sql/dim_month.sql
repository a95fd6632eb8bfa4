-- Month calendar: distinct month starts of the day calendar.
SELECT DISTINCT month_start_date, CAST(year(month_start_date) AS BIGINT) AS year,
       CAST(month(month_start_date) AS BIGINT) AS month_number,
       strftime(month_start_date, '%Y-%m') AS year_month_string
FROM dim_date ORDER BY month_start_date
