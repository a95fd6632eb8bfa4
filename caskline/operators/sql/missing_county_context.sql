-- City, address and zip code values of lines without a county.
WITH l AS (
  UNPIVOT (SELECT city, address, zipcode FROM invoice_lines WHERE county IS NULL)
  ON city, address, zipcode INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY 1, 2
