-- Staged sales: newest landed version per line, renamed ids, cleaned text, lenient casts.
SELECT
  invoice_line_no AS invoice_id,
  store AS store_id,
  vendor_no AS vendor_id,
  itemno AS item_id,
  CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN try_cast(substr(date, 1, 10) AS DATE) END AS transaction_date,
  upper(regexp_replace(name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS store_name,
  upper(regexp_replace(city, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS city,
  upper(regexp_replace(county, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS county,
  upper(regexp_replace(category_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS category_name,
  upper(regexp_replace(vendor_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS vendor_name,
  upper(regexp_replace(im_desc, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS item_description,
  CASE WHEN regexp_matches(pack, '^[+-]?[0-9]+$') THEN try_cast(pack AS BIGINT) END AS pack_size,
  CASE WHEN regexp_matches(bottle_volume_ml, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(bottle_volume_ml AS DOUBLE) END AS bottle_volume_ml,
  CASE WHEN regexp_matches(state_bottle_cost, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(state_bottle_cost AS DOUBLE) END AS state_bottle_cost,
  CASE WHEN regexp_matches(state_bottle_retail, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(state_bottle_retail AS DOUBLE) END AS state_bottle_retail,
  CASE WHEN regexp_matches(sale_bottles, '^[+-]?[0-9]+$') THEN try_cast(sale_bottles AS BIGINT) END AS bottles_sold,
  CASE WHEN regexp_matches(sale_dollars, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_dollars AS DOUBLE) END AS revenue,
  CASE WHEN regexp_matches(sale_liters, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_liters AS DOUBLE) END AS volume_liters_sold,
  CASE WHEN regexp_matches(sale_gallons, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(sale_gallons AS DOUBLE) END AS volume_gallons_sold,
  row_id,
  load_id
FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY invoice_line_no ORDER BY load_id DESC, row_id DESC) = 1
