-- Date range and sorted category and vendor lists offered by the filters.
SELECT (SELECT min(transaction_date) FROM build_fact_sales) AS min_date,
       (SELECT max(transaction_date) FROM build_fact_sales) AS max_date,
       (SELECT list(DISTINCT category_name_standardized ORDER BY category_name_standardized)
          FILTER (WHERE category_name_standardized IS NOT NULL) FROM category_mart) AS categories,
       (SELECT list(DISTINCT vendor_name_standardized ORDER BY vendor_name_standardized)
          FILTER (WHERE vendor_name_standardized IS NOT NULL) FROM vendor_mart) AS vendors
