-- Monthly series of the first five categories in (month, revenue desc, name) order.
WITH firsts AS (
  SELECT category_name_standardized AS c,
         min((sales_month, total_revenue IS NULL, -total_revenue, category_name_standardized)) AS f
  FROM category_mart WHERE category_name_standardized IS NOT NULL GROUP BY 1
),
pick AS (SELECT c FROM firsts ORDER BY f LIMIT 5)
SELECT sales_month, category_name_standardized, category_group, total_revenue
FROM category_mart WHERE category_name_standardized IN (SELECT c FROM pick)
