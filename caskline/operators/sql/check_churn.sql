-- Stores whose churn status disagrees with the inactivity bands.
SELECT store_id, inactivity_days, churn_status FROM store_mart
WHERE inactivity_days IS NOT NULL AND churn_status IS DISTINCT FROM
  CASE WHEN inactivity_days <= 30 THEN 'ACTIVE' WHEN inactivity_days <= 60 THEN 'AT_RISK_30_60'
       WHEN inactivity_days <= 90 THEN 'AT_RISK_60_90' ELSE 'CHURNED_90_PLUS' END
