-- Per raw column: type, filled and NULL counts, exact distinct values.
WITH l AS (
  SELECT * FROM invoice_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, 'string' AS data_type, count(value) AS non_null,
       count(*) - count(value) AS nulls, count(DISTINCT value) AS distinct_values
FROM l GROUP BY column_name
