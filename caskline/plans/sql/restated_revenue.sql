-- Revenue per month of the first landed and of the current version of every line.
WITH versions AS (
  SELECT invoice_line_no, CAST(CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN date_trunc('month', try_cast(substr(date, 1, 10) AS DATE)) END AS DATE) AS m,
         CASE WHEN regexp_matches(sale_dollars, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_dollars AS DOUBLE) END AS r,
         row_number() OVER (PARTITION BY invoice_line_no ORDER BY load_id, row_id) AS up,
         row_number() OVER (PARTITION BY invoice_line_no ORDER BY load_id DESC, row_id DESC) AS down
  FROM invoice_lines
),
lines AS (
  SELECT f.m AS first_month, f.r AS first_revenue, c.m AS current_month, c.r AS current_revenue
  FROM (SELECT * FROM versions WHERE up = 1) f JOIN (SELECT * FROM versions WHERE down = 1) c USING (invoice_line_no)
),
sides AS (
  SELECT first_month AS sales_month, coalesce(first_revenue, 0) AS f, 0 AS c, 0 AS changed FROM lines
  UNION ALL
  SELECT current_month, 0, coalesce(current_revenue, 0),
         CAST(first_month IS DISTINCT FROM current_month OR first_revenue IS DISTINCT FROM current_revenue AS INT)
  FROM lines
)
SELECT sales_month, sum(f) AS first_revenue, sum(c) AS current_revenue, sum(c) - sum(f) AS revenue_change,
       CAST(sum(changed) AS BIGINT) AS restated_lines
FROM sides GROUP BY sales_month
