-- Pages attempted at least once but never with a complete 200 response.
SELECT DISTINCT month, page_number FROM feed_pages p
WHERE NOT EXISTS (
  SELECT 1 FROM feed_pages u
  WHERE u.month = p.month AND u.page_number = p.page_number AND u.http_status = 200
    AND u.body IS NOT NULL AND json_valid(u.body) AND json_type(u.body) = 'ARRAY')
