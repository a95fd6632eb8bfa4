-- Vendor spellings containing SPIRITS, case ignored, with their line counts.
SELECT vendor_name, count(*) AS lines FROM invoice_lines
WHERE contains(upper(vendor_name), 'SPIRITS') GROUP BY 1
