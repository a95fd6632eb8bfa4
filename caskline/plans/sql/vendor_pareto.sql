-- Vendors by revenue with their cumulative share of all revenue.
WITH t AS (SELECT vendor_name_standardized, sum(total_revenue) AS total_revenue FROM vendor_mart GROUP BY 1)
SELECT CAST(row_number() OVER w AS BIGINT) AS rank, vendor_name_standardized, total_revenue,
       sum(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / nullif(sum(total_revenue) OVER (), 0) AS cum_pct
FROM t
WINDOW w AS (ORDER BY total_revenue DESC NULLS LAST, vendor_name_standardized)
