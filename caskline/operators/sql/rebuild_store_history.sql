-- Store versions by sale day: the last line of each day, complete places preferred.
WITH named AS (
  SELECT *, coalesce(city, '') <> '' AND coalesce(county, '') <> '' AS complete
  FROM stage_sales WHERE transaction_date IS NOT NULL AND coalesce(store_name, '') <> ''
),
counting AS (SELECT * FROM named QUALIFY complete OR NOT bool_or(complete) OVER (PARTITION BY store_id)),
days AS (
  SELECT store_id, transaction_date AS day, store_name,
         coalesce(nullif(city, ''), 'UNASSIGNED') AS city, coalesce(nullif(county, ''), 'UNASSIGNED') AS county
  FROM counting
  QUALIFY row_number() OVER (PARTITION BY store_id, transaction_date ORDER BY invoice_id DESC) = 1
),
starts AS (
  SELECT * FROM days
  WINDOW w AS (PARTITION BY store_id ORDER BY day)
  QUALIFY lag(day) OVER w IS NULL OR lag(store_name) OVER w <> store_name
       OR lag(city) OVER w <> city OR lag(county) OVER w <> county
)
SELECT store_id, store_name, city, county, day AS valid_from,
       lead(day) OVER (PARTITION BY store_id ORDER BY day) AS valid_to
FROM starts
