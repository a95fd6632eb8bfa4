-- Current dimension stores missing from the store mart.
SELECT DISTINCT store_id FROM dim_store
WHERE is_current AND store_id NOT IN (SELECT store_id FROM store_mart WHERE store_id IS NOT NULL)
