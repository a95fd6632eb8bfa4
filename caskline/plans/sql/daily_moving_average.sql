-- Daily revenue and the mean of this and the six previous observed days.
WITH d AS (
  SELECT transaction_date, coalesce(sum(revenue), 0.0) AS daily_revenue
  FROM build_fact_sales WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT transaction_date, daily_revenue,
       CASE WHEN count(*) OVER w = 7 THEN avg(daily_revenue) OVER w END AS moving_avg_7
FROM d
WINDOW w AS (ORDER BY transaction_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
