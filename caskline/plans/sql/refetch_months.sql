-- Landed lines that differ once the fetched months are in place.
WITH usable AS (
  SELECT DISTINCT month, page_number FROM feed_pages
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
complete AS (
  SELECT month FROM (SELECT DISTINCT month, page_number FROM feed_pages) p
  LEFT JOIN (SELECT *, true AS ok FROM usable) u USING (month, page_number)
  GROUP BY month HAVING bool_and(coalesce(ok, false))
)
SELECT coalesce(n.invoice_line_no, o.invoice_line_no) AS invoice_line_no,
       CASE WHEN o.invoice_line_no IS NULL THEN 'ADDED' WHEN n.invoice_line_no IS NULL THEN 'WITHDRAWN' ELSE 'CHANGED' END AS change,
       o.date AS old_date, o.sale_dollars AS old_dollars, n.date AS new_date, n.sale_dollars AS new_dollars
FROM land_raw_lines o FULL JOIN ingest_feed_pages n ON o.invoice_line_no = n.invoice_line_no
WHERE CASE WHEN n.invoice_line_no IS NULL THEN substr(o.date, 1, 7) IN (SELECT month FROM complete)
           WHEN o.invoice_line_no IS NULL THEN true
           ELSE (o.date, o.store, o.name, o.address, o.city, o.zipcode, o.county, o.category, o.category_name, o.vendor_no,
                 o.vendor_name, o.itemno, o.im_desc, o.pack, o.bottle_volume_ml, o.state_bottle_cost, o.state_bottle_retail,
                 o.sale_bottles, o.sale_dollars, o.sale_liters, o.sale_gallons)
                IS DISTINCT FROM
                (n.date, n.store, n.name, n.address, n.city, n.zipcode, n.county, n.category, n.category_name, n.vendor_no,
                 n.vendor_name, n.itemno, n.im_desc, n.pack, n.bottle_volume_ml, n.state_bottle_cost, n.state_bottle_retail,
                 n.sale_bottles, n.sale_dollars, n.sale_liters, n.sale_gallons) END
