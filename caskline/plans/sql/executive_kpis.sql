-- Whole-period net revenue, litres and unweighted mean line unit price.
SELECT coalesce(sum(revenue), 0.0) AS total_revenue,
       coalesce(sum(volume_liters_sold), 0.0) AS total_volume,
       avg(avg_unit_price) AS avg_unit_price
FROM build_fact_sales
