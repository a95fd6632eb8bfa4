-- Latest expected count per month beside the distinct landed lines of that month.
WITH c AS (
  SELECT partition, expected_rows, timezone('UTC', checked_at) AS checked_at FROM count_checks
  QUALIFY row_number() OVER (PARTITION BY partition ORDER BY checked_at DESC, expected_rows DESC NULLS LAST) = 1
),
l AS (SELECT substr(date, 1, 7) AS ym, count(DISTINCT invoice_line_no) AS n FROM invoice_lines GROUP BY 1)
SELECT c.partition, c.expected_rows, c.checked_at, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(l.n, 0) - c.expected_rows AS BIGINT) AS difference
FROM c LEFT JOIN l ON l.ym = substr(c.partition, 1, 7)
