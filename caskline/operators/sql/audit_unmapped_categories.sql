-- Category names the alias list misses, with line counts and revenue.
SELECT category_name_standardized AS category_fallback_name, count(*) AS occurrences,
       round(sum(revenue), 2) AS unmapped_revenue
FROM standardize_sales WHERE category_mapping_match IS NULL
GROUP BY 1 ORDER BY unmapped_revenue DESC NULLS LAST, category_fallback_name NULLS FIRST
