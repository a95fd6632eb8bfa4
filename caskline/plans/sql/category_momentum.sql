-- Mean MoM growth per category, ranked.
SELECT category_name_standardized, avg(mom_growth_pct) AS avg_mom_growth
FROM category_mart WHERE category_name_standardized IS NOT NULL
GROUP BY 1 ORDER BY avg_mom_growth DESC NULLS LAST, category_name_standardized
