-- Day calendar over the whole years spanned by the fact's sale days.
WITH b AS (SELECT year(min(transaction_date)) AS y0, year(max(transaction_date)) AS y1 FROM build_fact_sales),
d AS (
  SELECT CAST(unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 31), INTERVAL 1 DAY)) AS DATE) AS date_day
  FROM b
)
SELECT date_day,
  CAST(year(date_day) AS BIGINT) AS year, CAST(month(date_day) AS BIGINT) AS month,
  CAST(day(date_day) AS BIGINT) AS day, CAST(quarter(date_day) AS BIGINT) AS quarter,
  strftime(date_day, '%Y-%m') AS year_month,
  CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
  CAST(last_day(date_day) AS DATE) AS month_end_date,
  CAST(year(date_day) AS VARCHAR) || '-Q' || CAST(quarter(date_day) AS VARCHAR) AS year_quarter,
  CAST(dayofweek(date_day) + 1 AS BIGINT) AS day_of_week,
  strftime(date_day, '%A') AS day_name,
  CAST(strftime(date_day, '%U') AS BIGINT) AS week_of_year,
  CAST(weekofyear(date_day) AS BIGINT) AS iso_week,
  dayofweek(date_day) IN (0, 6) AS is_weekend,
  date_day = CAST(date_trunc('month', date_day) AS DATE) AS is_month_start,
  date_day = CAST(last_day(date_day) AS DATE) AS is_month_end,
  date_day = CAST(date_trunc('quarter', date_day) AS DATE) AS is_quarter_start,
  date_day = CAST(last_day(date_trunc('quarter', date_day) + INTERVAL 2 MONTH) AS DATE) AS is_quarter_end,
  date_day = CAST(date_trunc('year', date_day) AS DATE) AS is_year_start,
  date_day = make_date(year(date_day), 12, 31) AS is_year_end
FROM d
