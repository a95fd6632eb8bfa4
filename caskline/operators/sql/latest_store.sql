-- Each store's attributes from its newest staged line.
SELECT store_id, store_name,
       coalesce(city, 'UNASSIGNED') AS city,
       coalesce(county, 'UNASSIGNED') AS county,
       load_id AS ingested_at
FROM stage_sales
QUALIFY row_number() OVER (PARTITION BY store_id
                           ORDER BY load_id DESC, transaction_date DESC NULLS LAST, invoice_id DESC) = 1
