-- Category x month mean MoM growth; cells with only NULLs absent.
SELECT category_name_standardized, sales_month, avg(mom_growth_pct) AS mean_mom_growth
FROM category_mart
WHERE category_name_standardized IS NOT NULL AND mom_growth_pct IS NOT NULL
GROUP BY 1, 2
