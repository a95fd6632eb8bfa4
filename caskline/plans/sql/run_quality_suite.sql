-- Violation count and status of every check.
WITH c AS (
  SELECT 'check_unique' AS check_name, (SELECT count(*) FROM check_unique) AS violations
  UNION ALL SELECT 'check_not_null', (SELECT count(*) FROM check_not_null)
  UNION ALL SELECT 'check_not_empty', (SELECT count(*) FROM check_not_empty)
  UNION ALL SELECT 'check_between', (SELECT count(*) FROM check_between)
  UNION ALL SELECT 'check_non_negative', (SELECT count(*) FROM check_non_negative)
  UNION ALL SELECT 'check_reconciliation', (SELECT count(*) FROM check_reconciliation)
  UNION ALL SELECT 'check_grid', (SELECT count(*) FROM check_grid)
  UNION ALL SELECT 'check_coverage', (SELECT count(*) FROM check_coverage)
  UNION ALL SELECT 'check_churn', (SELECT count(*) FROM check_churn)
  UNION ALL SELECT 'check_inactivity', (SELECT count(*) FROM check_inactivity)
)
SELECT check_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
