-- Stores with a negative lifetime metric.
SELECT store_id, total_revenue, total_transactions, total_bottles_sold, total_volume_liters
FROM store_mart
WHERE total_revenue < 0 OR total_transactions < 0 OR total_bottles_sold < 0 OR total_volume_liters < 0
