-- Ten vendors with the largest whole-period revenue.
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, vendor_name_standardized) AS INTEGER) AS rank,
       vendor_name_standardized, total_revenue
FROM (SELECT vendor_name_standardized, sum(total_revenue) AS total_revenue FROM vendor_mart GROUP BY 1)
QUALIFY rank <= 10
