-- New and corrected lines whose lag behind the latest day of earlier loads exceeds each lookback.
WITH r AS (
  SELECT DISTINCT ON (row_id) invoice_line_no, load_id, row_id,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(substr(date, 1, 10) AS DATE) END AS day,
         CASE WHEN regexp_matches(sale_dollars, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_dollars AS DOUBLE) END AS revenue
  FROM invoice_lines
),
v AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_line_no ORDER BY load_id, row_id) = 1 AS is_new,
         max(day) OVER (ORDER BY load_id RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - day AS lag
  FROM r
),
asked AS (SELECT 0 AS d UNION SELECT 10 UNION SELECT lag FROM v WHERE lag > 0)
SELECT CAST(d AS BIGINT) AS lookback_days,
       count(*) FILTER (WHERE is_new AND lag > d) AS missed_new,
       count(*) FILTER (WHERE NOT is_new AND lag > d) AS missed_corrections,
       coalesce(sum(revenue) FILTER (WHERE is_new AND lag > d), 0) AS missed_revenue
FROM asked LEFT JOIN v ON v.lag > asked.d GROUP BY d
