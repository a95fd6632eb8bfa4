-- Ten stores with the largest lifetime revenue.
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, store_id) AS INTEGER) AS rank,
       store_id, store_name, total_revenue
FROM store_mart QUALIFY rank <= 10
