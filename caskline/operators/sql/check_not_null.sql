-- Core rows missing date, city, revenue or bottles.
SELECT invoice_id, transaction_date, city, revenue, bottles_sold FROM core_sales
WHERE transaction_date IS NULL OR city IS NULL OR revenue IS NULL OR bottles_sold IS NULL
