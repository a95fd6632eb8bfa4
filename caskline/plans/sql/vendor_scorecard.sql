-- Per vendor: revenue, rank, cumulative share, mean share, active months, latest growth.
WITH t AS (SELECT vendor_name_standardized, sum(total_revenue) AS total_revenue FROM vendor_mart GROUP BY 1),
p AS (
  SELECT vendor_name_standardized, total_revenue,
         CAST(row_number() OVER w AS BIGINT) AS rank,
         sum(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / nullif(sum(total_revenue) OVER (), 0) AS cum_pct
  FROM t WINDOW w AS (ORDER BY total_revenue DESC NULLS LAST, vendor_name_standardized)
),
s AS (
  SELECT vendor_name_standardized, avg(revenue_share) AS avg_revenue_share,
         CAST(count(*) FILTER (WHERE transaction_count > 0) AS BIGINT) AS months_active,
         max(mom_growth_pct) FILTER (WHERE sales_month = (SELECT max(sales_month) FROM vendor_mart)) AS latest_mom_growth
  FROM vendor_mart GROUP BY 1
)
SELECT p.vendor_name_standardized, p.total_revenue, p.rank, p.cum_pct, s.avg_revenue_share,
       s.months_active, s.latest_mom_growth
FROM p JOIN s USING (vendor_name_standardized)
