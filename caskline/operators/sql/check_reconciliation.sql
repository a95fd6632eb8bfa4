-- Mart revenue against fact revenue per month and entity, gaps above one cent.
WITH f_v AS (SELECT sales_month, vendor_name_standardized AS e, sum(revenue) AS r FROM build_fact_sales
             WHERE sales_month IS NOT NULL AND vendor_name_standardized IS NOT NULL GROUP BY 1, 2),
     m_v AS (SELECT sales_month, vendor_name_standardized AS e, sum(total_revenue) AS r FROM vendor_mart
             WHERE vendor_name_standardized IS NOT NULL GROUP BY 1, 2),
     f_c AS (SELECT sales_month, county AS e, sum(revenue) AS r FROM build_fact_sales
             WHERE sales_month IS NOT NULL AND county IS NOT NULL GROUP BY 1, 2),
     m_c AS (SELECT sales_month, county AS e, sum(total_revenue) AS r FROM county_mart
             WHERE county IS NOT NULL GROUP BY 1, 2),
     f_g AS (SELECT sales_month, category_name_standardized AS e, sum(revenue) AS r FROM build_fact_sales
             WHERE sales_month IS NOT NULL AND category_name_standardized IS NOT NULL GROUP BY 1, 2),
     m_g AS (SELECT sales_month, category_name_standardized AS e, sum(total_revenue) AS r FROM category_mart
             WHERE category_name_standardized IS NOT NULL GROUP BY 1, 2),
     d AS (
       SELECT 'vendor_mart' AS mart, m.sales_month, m.e AS entity, m.r AS mart_revenue, f.r AS fact_revenue
       FROM m_v m JOIN f_v f USING (sales_month, e)
       UNION ALL
       SELECT 'county_mart', m.sales_month, m.e, m.r, f.r FROM m_c m JOIN f_c f USING (sales_month, e)
       UNION ALL
       SELECT 'category_mart', m.sales_month, m.e, m.r, f.r FROM m_g m JOIN f_g f USING (sales_month, e)
     )
SELECT mart, sales_month, entity, mart_revenue, fact_revenue, mart_revenue - fact_revenue AS diff,
       'VALUE_MISMATCH' AS test_type
FROM d WHERE abs(mart_revenue - fact_revenue) > 0.01
