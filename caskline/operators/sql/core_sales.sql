-- Core sales: NULL geography filled, sales and returns classified, load columns dropped.
SELECT
  invoice_id, store_id, vendor_id, item_id, transaction_date, store_name,
  coalesce(city, 'UNASSIGNED') AS city,
  coalesce(county, 'UNASSIGNED') AS county,
  category_name, vendor_name, item_description, pack_size, bottle_volume_ml,
  state_bottle_cost, state_bottle_retail, bottles_sold, revenue, volume_liters_sold,
  volume_gallons_sold,
  CASE WHEN revenue <= 0 THEN 'RETURN' ELSE 'SALE' END AS transaction_type,
  coalesce(revenue <= 0, false) AS is_return
FROM stage_sales
