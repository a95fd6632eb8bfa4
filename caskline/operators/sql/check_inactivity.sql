-- Stores with negative inactivity beside the latest purchase date.
SELECT store_id, inactivity_days, last_purchase_date,
       (SELECT max(last_purchase_date) FROM store_mart) AS latest_date
FROM store_mart WHERE inactivity_days < 0
