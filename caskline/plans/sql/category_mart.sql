-- Observed category months with growth, 3-row trend, seasonal index and decomposition.
WITH cells AS (
  SELECT category_group AS g, category_name_standardized AS c, sales_month AS m,
         sum(revenue) AS total_revenue, sum(volume_liters_sold) AS total_volume,
         count(*) AS transaction_count
  FROM build_fact_sales WHERE sales_month IS NOT NULL
  GROUP BY 1, 2, 3
),
w AS (
  SELECT *,
    lag(total_revenue, 1) OVER (PARTITION BY g, c ORDER BY m) AS prev_month_revenue,
    lag(total_revenue, 12) OVER (PARTITION BY g, c ORDER BY m) AS prev_year_revenue,
    avg(total_revenue) OVER (PARTITION BY g, c ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trend_revenue,
    avg(total_revenue) OVER (PARTITION BY g, c, month(m)) / nullif(avg(total_revenue) OVER (PARTITION BY g, c), 0) AS seasonal_index
  FROM cells
)
SELECT m AS sales_month, c AS category_name_standardized, g AS category_group,
       total_revenue, total_volume, transaction_count, prev_month_revenue, prev_year_revenue,
       (total_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) AS mom_growth_pct,
       (total_revenue - prev_year_revenue) / nullif(prev_year_revenue, 0) AS yoy_growth_pct,
       trend_revenue, seasonal_index,
       trend_revenue * seasonal_index AS expected_revenue,
       total_revenue - trend_revenue * seasonal_index AS residual_revenue
FROM w
