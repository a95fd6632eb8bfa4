-- Raw line ids occurring more than once.
SELECT invoice_line_no, count(*) AS occurrences FROM invoice_lines
WHERE invoice_line_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1
