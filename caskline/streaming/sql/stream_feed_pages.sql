-- Continuous page parsing ends equal to parsing all pages at once.
SELECT * FROM ingest_feed_pages
