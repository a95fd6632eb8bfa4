-- Fact vendor x fact month pairs missing from the vendor mart.
SELECT v.vendor_name_standardized, m.sales_month
FROM (SELECT DISTINCT vendor_name_standardized FROM build_fact_sales) v
CROSS JOIN (SELECT DISTINCT sales_month FROM build_fact_sales WHERE sales_month IS NOT NULL) m
WHERE NOT EXISTS (SELECT 1 FROM vendor_mart x
                  WHERE x.vendor_name_standardized = v.vendor_name_standardized
                    AND x.sales_month = m.sales_month)
