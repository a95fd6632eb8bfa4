-- Standardized sales: alias lists keyed by normalized names, one entry per key.
SELECT
  c.*,
  vk.vendor_key,
  ck.category_key,
  coalesce(v.canonical, c.vendor_name) AS vendor_name_standardized,
  v.canonical AS vendor_mapping_match,
  coalesce(m.canonical, c.category_name) AS category_name_standardized,
  m.canonical AS category_mapping_match,
  coalesce(m.grp, 'OTHER') AS category_group,
  coalesce(m.spirit, 'OTHER') AS spirit_type
FROM core_sales c
CROSS JOIN LATERAL (
  SELECT upper(regexp_replace(regexp_replace(c.vendor_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS vendor_key
) vk
CROSS JOIN LATERAL (
  SELECT upper(regexp_replace(regexp_replace(c.category_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS category_key
) ck
LEFT JOIN (
  SELECT upper(regexp_replace(regexp_replace(raw_vendor_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS k,
         min(regexp_replace(canonical_vendor_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical
  FROM vendor_aliases
  WHERE raw_vendor_name IS NOT NULL AND canonical_vendor_name IS NOT NULL
  GROUP BY 1
) v ON v.k = vk.vendor_key
LEFT JOIN (
  SELECT k, canonical, grp, spirit FROM (
    SELECT upper(regexp_replace(regexp_replace(raw_category_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS k,
           regexp_replace(canonical_category, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS canonical,
           regexp_replace(category_group, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS grp,
           regexp_replace(spirit_type, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS spirit
    FROM category_aliases
    WHERE raw_category_name IS NOT NULL AND canonical_category IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY canonical, grp NULLS FIRST, spirit NULLS FIRST) = 1
) m ON m.k = ck.category_key
