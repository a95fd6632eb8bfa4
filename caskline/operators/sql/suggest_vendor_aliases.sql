-- Unmapped vendor names with the match of their vendor numbers, else their cleaned first firm.
WITH missed AS (SELECT * FROM standardize_sales WHERE vendor_name IS NOT NULL AND vendor_mapping_match IS NULL),
votes AS (
  SELECT k.vendor_key, s.vendor_mapping_match AS named
  FROM (SELECT DISTINCT vendor_key, vendor_id FROM missed WHERE vendor_id <> '') k
  JOIN standardize_sales s ON s.vendor_id = k.vendor_id AND s.vendor_mapping_match IS NOT NULL
  GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY k.vendor_key ORDER BY count(*) DESC, s.vendor_mapping_match) = 1
),
names AS (
  SELECT vendor_key, count(*) AS lines, coalesce(sum(revenue), 0) AS revenue,
         nullif(upper(regexp_replace(regexp_replace(regexp_replace(vendor_key, '(?s)[/;|].*$', ''),
           '(?i)[,.\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\b(?:LLC|INC|CORPORATION|CORP|LTD|INCORPORATED)\b\.?', '', 'g'),
           '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS cleaned
  FROM missed GROUP BY vendor_key
)
SELECT vendor_key AS raw_vendor_name, coalesce(named, cleaned) AS canonical_vendor_name,
       CASE WHEN named IS NOT NULL THEN 'NUMBER' WHEN cleaned IS NOT NULL THEN 'CLEANED' END AS basis,
       lines, revenue
FROM names LEFT JOIN votes USING (vendor_key)
