-- Twenty most frequent raw vendor spellings.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, vendor_name) AS INTEGER) AS rank,
       vendor_name AS value, count(*) AS count
FROM invoice_lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name
QUALIFY rank <= 20
