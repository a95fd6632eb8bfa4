-- Top category by revenue and the mean MoM growth over all category rows.
SELECT
  (SELECT category_name_standardized FROM category_mart
   WHERE category_name_standardized IS NOT NULL
   GROUP BY 1 ORDER BY sum(total_revenue) DESC NULLS LAST, 1 LIMIT 1) AS top_category,
  (SELECT avg(mom_growth_pct) FROM category_mart) AS avg_mom_growth
