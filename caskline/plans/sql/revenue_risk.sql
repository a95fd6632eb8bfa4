-- Stores more than 20,000 below the mean store revenue.
SELECT store_id, store_name, county, total_revenue,
       total_revenue - (SELECT avg(total_revenue) FROM store_mart) AS variance
FROM store_mart
WHERE total_revenue - (SELECT avg(total_revenue) FROM store_mart) < -20000
