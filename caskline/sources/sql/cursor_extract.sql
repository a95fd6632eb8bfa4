-- Raw lines dated on or after 2025-03-01 (real calendar days only).
SELECT * FROM invoice_lines
WHERE CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN try_cast(substr(date, 1, 10) AS DATE) END >= DATE '2025-03-01'
