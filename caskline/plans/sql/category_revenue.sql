-- Whole-period revenue per category, largest first.
SELECT category_name_standardized, sum(total_revenue) AS total_revenue
FROM category_mart WHERE category_name_standardized IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, category_name_standardized
