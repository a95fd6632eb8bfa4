-- Each page's attempts up to its first success, three at most, and the last one's answer.
WITH tries AS (
  SELECT *, row_number() OVER (PARTITION BY month, page_number ORDER BY fetched_at, page_id) AS n,
         CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS fetched
  FROM feed_pages
),
last AS (
  SELECT month, page_number, coalesce(min(n) FILTER (WHERE fetched), max(n)) AS n
  FROM tries WHERE n <= 3 GROUP BY month, page_number
)
SELECT month, page_number, n AS attempts, http_status, fetched,
       CASE WHEN fetched THEN CAST(json_array_length(body) AS BIGINT) END AS records,
       CASE WHEN fetched THEN body END AS body
FROM tries JOIN last USING (month, page_number, n)
