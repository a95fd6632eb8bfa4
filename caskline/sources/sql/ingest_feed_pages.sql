-- Raw lines from feed pages: latest usable attempt per page, latest record per line.
WITH att AS (
  SELECT * FROM feed_pages
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
chosen AS (
  SELECT * FROM att
  QUALIFY row_number() OVER (PARTITION BY month, page_number ORDER BY fetched_at DESC, page_id DESC) = 1
),
recs AS (
  SELECT month, fetched_at, page_id,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos,
         unnest(json_extract(body, '$[*]')) AS r
  FROM chosen
),
flat AS (
  SELECT month, fetched_at, page_id, pos,
    json_extract_string(r, '$.invoice_line_no') AS invoice_line_no,
    json_extract_string(r, '$.date') AS date,
    json_extract_string(r, '$.store') AS store,
    json_extract_string(r, '$.name') AS name,
    json_extract_string(r, '$.address') AS address,
    json_extract_string(r, '$.city') AS city,
    json_extract_string(r, '$.zipcode') AS zipcode,
    json_extract_string(r, '$.county') AS county,
    json_extract_string(r, '$.category') AS category,
    json_extract_string(r, '$.category_name') AS category_name,
    json_extract_string(r, '$.vendor_no') AS vendor_no,
    json_extract_string(r, '$.vendor_name') AS vendor_name,
    json_extract_string(r, '$.itemno') AS itemno,
    json_extract_string(r, '$.im_desc') AS im_desc,
    json_extract_string(r, '$.pack') AS pack,
    json_extract_string(r, '$.bottle_volume_ml') AS bottle_volume_ml,
    json_extract_string(r, '$.state_bottle_cost') AS state_bottle_cost,
    json_extract_string(r, '$.state_bottle_retail') AS state_bottle_retail,
    json_extract_string(r, '$.sale_bottles') AS sale_bottles,
    json_extract_string(r, '$.sale_dollars') AS sale_dollars,
    json_extract_string(r, '$.sale_liters') AS sale_liters,
    json_extract_string(r, '$.sale_gallons') AS sale_gallons
  FROM recs
)
SELECT invoice_line_no, date, store, name, address, city, zipcode, county, category,
       category_name, vendor_no, vendor_name, itemno, im_desc, pack, bottle_volume_ml,
       state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars, sale_liters,
       sale_gallons, month
FROM flat WHERE invoice_line_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_line_no ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
