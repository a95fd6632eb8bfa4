-- Pearson r of litres and dollars for sales and for returns.
WITH n AS (
  SELECT CASE WHEN regexp_matches(sale_liters, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_liters AS DOUBLE) END AS x,
         CASE WHEN regexp_matches(sale_dollars, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_dollars AS DOUBLE) END AS y
  FROM invoice_lines
)
SELECT CASE WHEN y <= 0 THEN 'RETURN' ELSE 'SALE' END AS transaction_type, count(*) AS rows,
       regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) AS corr
FROM n GROUP BY 1
