-- Distinct vendor spellings reduced to the first named firm without its legal suffix.
WITH f AS (
  SELECT vendor_name,
         regexp_replace(upper(regexp_replace(vendor_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '(?s)[/;|].*$', '') AS first_firm
  FROM (SELECT DISTINCT vendor_name FROM invoice_lines WHERE vendor_name IS NOT NULL)
)
SELECT vendor_name,
       upper(regexp_replace(regexp_replace(first_firm, '(?i)[,.\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\b(?:LLC|INC|CORPORATION|CORP|LTD|INCORPORATED)\b\.?', '', 'g'),
         '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS primary_vendor
FROM f
