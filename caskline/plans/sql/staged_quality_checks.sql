-- Violation counts of the staged-table checks.
WITH c AS (
  SELECT 'staged_not_null' AS check_name,
         (SELECT count(*) FROM stage_sales WHERE transaction_date IS NULL OR store_id IS NULL
                                             OR bottles_sold IS NULL OR revenue IS NULL) AS violations
  UNION ALL SELECT 'staged_unique_invoice_id',
         (SELECT count(*) FROM (SELECT invoice_id FROM stage_sales WHERE invoice_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'staged_unique_row_id',
         (SELECT count(*) FROM (SELECT row_id FROM stage_sales WHERE row_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
)
SELECT check_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
