-- Pearson r for every ordered pair of the five numeric raw fields.
WITH n AS (
  SELECT row_number() OVER () AS rid,
    CASE WHEN regexp_matches(state_bottle_cost, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(state_bottle_cost AS DOUBLE) END AS state_bottle_cost,
    CASE WHEN regexp_matches(state_bottle_retail, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(state_bottle_retail AS DOUBLE) END AS state_bottle_retail,
    CASE WHEN regexp_matches(sale_bottles, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_bottles AS DOUBLE) END AS sale_bottles,
    CASE WHEN regexp_matches(sale_dollars, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_dollars AS DOUBLE) END AS sale_dollars,
    CASE WHEN regexp_matches(sale_liters, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_liters AS DOUBLE) END AS sale_liters
  FROM invoice_lines
),
l AS (
  SELECT * FROM n UNPIVOT INCLUDE NULLS (v FOR name IN
    (state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars, sale_liters))
)
SELECT a.name AS col_a, b.name AS col_b,
  CASE WHEN a.name = b.name
       THEN CASE WHEN regr_count(b.v, a.v) >= 2 AND regr_sxx(b.v, a.v) > 0 THEN 1.0 END
       ELSE regr_sxy(b.v, a.v) / nullif(sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)), 0) END AS corr
FROM l a JOIN l b USING (rid)
GROUP BY a.name, b.name
