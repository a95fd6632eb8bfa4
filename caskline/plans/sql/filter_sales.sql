-- Fact lines from 2024-11-01 to 2025-02-28 in the VODKA and RUM categories.
SELECT * FROM build_fact_sales
WHERE transaction_date BETWEEN DATE '2024-11-01' AND DATE '2025-02-28'
  AND category_name_standardized IN ('VODKA', 'RUM')
