-- Vendor alias keys with repeated entries, padded canonical values or several canonical names.
SELECT mapping_key, entries, canonical_names, padded, canonical_names > 1 AS is_conflict
FROM (
  SELECT
    upper(regexp_replace(regexp_replace(raw_vendor_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS mapping_key,
    count(*) AS entries,
    count(DISTINCT regexp_replace(canonical_vendor_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical_names,
    coalesce(bool_or(canonical_vendor_name <> regexp_replace(canonical_vendor_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), false) AS padded
  FROM vendor_aliases
  WHERE raw_vendor_name IS NOT NULL
  GROUP BY 1
)
WHERE entries > 1 OR padded
