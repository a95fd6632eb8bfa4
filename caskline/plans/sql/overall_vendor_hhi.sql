-- Whole-period vendor concentration on a 0-1 scale.
SELECT sum(x * x) / nullif(sum(x) * sum(x), 0) AS hhi
FROM (SELECT vendor_name_standardized, sum(total_revenue) AS x FROM vendor_mart GROUP BY 1)
