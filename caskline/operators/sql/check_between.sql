-- Core rows with revenue outside -100,000 to 500,000.
SELECT invoice_id, revenue FROM core_sales WHERE revenue < -100000 OR revenue > 500000
