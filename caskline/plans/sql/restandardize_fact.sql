-- Lines whose vendor name changes once the spacing entries join the alias list.
WITH names AS (
  SELECT upper(regexp_replace(regexp_replace(raw_vendor_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS k,
         min(regexp_replace(canonical_vendor_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS new_name,
         min(regexp_replace(canonical_vendor_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) FILTER (WHERE notes IS DISTINCT FROM 'Spacing') AS old_name
  FROM vendor_aliases
  WHERE raw_vendor_name IS NOT NULL AND canonical_vendor_name IS NOT NULL
  GROUP BY 1
)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS sales_month,
       coalesce(old_name, vendor_name) AS old_vendor, coalesce(new_name, vendor_name) AS new_vendor,
       count(*) AS lines, sum(revenue) AS revenue
FROM core_sales JOIN names ON k = upper(regexp_replace(regexp_replace(vendor_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g'))
WHERE coalesce(old_name, vendor_name) <> coalesce(new_name, vendor_name)
GROUP BY ALL
