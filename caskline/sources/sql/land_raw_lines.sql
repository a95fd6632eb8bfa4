-- Newest landed version per line with its year and month folder numbers.
SELECT *, CAST(try_cast(substr(date, 1, 4) AS INTEGER) AS INTEGER) AS year,
          CAST(try_cast(substr(date, 6, 2) AS INTEGER) AS INTEGER) AS month
FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY invoice_line_no ORDER BY load_id DESC, row_id DESC) = 1
