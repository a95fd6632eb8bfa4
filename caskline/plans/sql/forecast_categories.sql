-- Latest trend times season for the next three months; each past month forecast from the months before it.
WITH m AS (
  SELECT category_group AS g, category_name_standardized AS c, sales_month AS m, total_revenue AS r,
         trend_revenue AS t, seasonal_index AS s
  FROM category_mart
),
past AS (
  SELECT now.g, now.c, now.m, any_value(now.r) AS r,
         arg_max(old.t, old.m) AS trend,
         avg(old.r) FILTER (WHERE month(old.m) = month(now.m)) / nullif(avg(old.r), 0) AS season
  FROM m now JOIN m old ON old.g IS NOT DISTINCT FROM now.g AND old.c IS NOT DISTINCT FROM now.c AND old.m < now.m
  GROUP BY 1, 2, 3
),
errors AS (SELECT g, c, avg(abs(r - trend * season)) AS typical_error FROM past GROUP BY 1, 2),
latest AS (SELECT g, c, t FROM m QUALIFY row_number() OVER (PARTITION BY g, c ORDER BY m DESC) = 1),
ahead AS (SELECT (max(m) + to_months(k))::DATE AS m FROM m, range(1, 4) k(k) GROUP BY k)
SELECT l.g AS category_group, l.c AS category_name_standardized, a.m AS sales_month,
       l.t * (SELECT any_value(s) FROM m WHERE m.g IS NOT DISTINCT FROM l.g AND m.c IS NOT DISTINCT FROM l.c
                                           AND month(m.m) = month(a.m)) AS forecast_revenue,
       e.typical_error
FROM latest l CROSS JOIN ahead a
LEFT JOIN errors e ON e.g IS NOT DISTINCT FROM l.g AND e.c IS NOT DISTINCT FROM l.c
