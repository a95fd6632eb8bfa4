-- Usable entries of both alias lists, one row per list and key with the smallest names.
WITH entries AS (
  SELECT 'vendor' AS alias_list, upper(regexp_replace(regexp_replace(raw_vendor_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS alias_key,
         regexp_replace(canonical_vendor_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS canonical_name,
         CAST(NULL AS VARCHAR) AS category_group, CAST(NULL AS VARCHAR) AS spirit_type
  FROM vendor_aliases
  UNION ALL
  SELECT 'category', upper(regexp_replace(regexp_replace(raw_category_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')),
         regexp_replace(canonical_category, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), nullif(category_group, ''), nullif(spirit_type, '')
  FROM category_aliases
)
SELECT alias_list, alias_key, canonical_name, category_group, spirit_type,
       count(*) OVER same AS entries,
       min(canonical_name) OVER same <> max(canonical_name) OVER same AS is_conflict
FROM entries
WHERE alias_key <> '' AND canonical_name <> ''
WINDOW same AS (PARTITION BY alias_list, alias_key)
QUALIFY row_number() OVER (PARTITION BY alias_list, alias_key ORDER BY canonical_name, category_group NULLS LAST, spirit_type NULLS LAST) = 1
