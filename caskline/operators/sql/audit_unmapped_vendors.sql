-- Top twenty unmapped vendor names by revenue with their share of the unmapped pool.
WITH g AS (
  SELECT vendor_name_standardized AS vendor_fallback_name, count(*) AS transaction_count,
         sum(revenue) AS rev, max(vendor_name) AS sample_raw_name
  FROM standardize_sales WHERE vendor_mapping_match IS NULL GROUP BY 1
)
SELECT vendor_fallback_name, transaction_count, round(rev, 2) AS unmapped_revenue,
       round(100.0 * rev / nullif((SELECT sum(rev) FROM g), 0), 2) AS pct_of_unmapped_pool,
       sample_raw_name
FROM g ORDER BY unmapped_revenue DESC NULLS LAST, vendor_fallback_name NULLS FIRST LIMIT 20
