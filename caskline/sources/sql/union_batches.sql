-- Landed lines followed by parsed feed records, matched by name.
SELECT *, NULL::VARCHAR AS month FROM invoice_lines
UNION ALL BY NAME
SELECT *, NULL::VARCHAR AS row_id, NULL::VARCHAR AS load_id FROM ingest_feed_pages
