-- Number of stores and mean store revenue.
SELECT count(DISTINCT store_id) AS store_count, avg(total_revenue) AS avg_store_revenue FROM store_mart
