-- Daily net revenue and line counts of the newest line versions.
SELECT transaction_date, coalesce(sum(revenue), 0.0) AS daily_revenue, count(*) AS lines
FROM stage_sales WHERE transaction_date IS NOT NULL GROUP BY 1
