-- Every dated line under the latest store version that started by its day, else under the first.
WITH owned AS (
  SELECT s.store_id, s.transaction_date, s.revenue,
         coalesce(max(d.valid_from) FILTER (WHERE CAST(d.valid_from AS DATE) <= s.transaction_date), min(d.valid_from)) AS valid_from
  FROM stage_sales s JOIN dim_store d USING (store_id)
  WHERE s.transaction_date IS NOT NULL
  GROUP BY s.invoice_id, s.store_id, s.transaction_date, s.revenue
)
SELECT d.store_id, d.valid_from, d.store_name, d.city, d.county, count(o.store_id) AS lines,
       coalesce(sum(o.revenue), 0) AS revenue, count(DISTINCT o.transaction_date) AS active_days,
       min(o.transaction_date) AS first_sale, max(o.transaction_date) AS last_sale
FROM dim_store d LEFT JOIN owned o USING (store_id, valid_from)
GROUP BY ALL
