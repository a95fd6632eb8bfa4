-- Ten stores with the highest revenue per litre.
WITH s AS (SELECT store_id, store_name, total_revenue,
                  total_revenue / nullif(total_volume_liters, 0) AS revenue_per_liter FROM store_mart)
SELECT CAST(row_number() OVER (ORDER BY revenue_per_liter DESC, store_id) AS INTEGER) AS rank,
       store_id, store_name, total_revenue, revenue_per_liter
FROM s WHERE revenue_per_liter IS NOT NULL QUALIFY rank <= 10
