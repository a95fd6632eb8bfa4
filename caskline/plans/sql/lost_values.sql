-- Raw texts whose staged value is NULL, counted over the newest version of each line.
WITH kept AS (
  SELECT r.*, s.* EXCLUDE (row_id, load_id, bottle_volume_ml, state_bottle_cost, state_bottle_retail),
         s.bottle_volume_ml AS s_volume, s.state_bottle_cost AS s_cost, s.state_bottle_retail AS s_retail
  FROM (SELECT * FROM invoice_lines
        QUALIFY row_number() OVER (PARTITION BY invoice_line_no ORDER BY load_id DESC, row_id DESC) = 1) r
  JOIN stage_sales s ON s.invoice_id = r.invoice_line_no
),
lost AS (
  SELECT 'transaction_date' AS column_name, date AS raw_value FROM kept WHERE transaction_date IS NULL
  UNION ALL SELECT 'pack_size', pack FROM kept WHERE pack_size IS NULL
  UNION ALL SELECT 'bottle_volume_ml', bottle_volume_ml FROM kept WHERE s_volume IS NULL
  UNION ALL SELECT 'state_bottle_cost', state_bottle_cost FROM kept WHERE s_cost IS NULL
  UNION ALL SELECT 'state_bottle_retail', state_bottle_retail FROM kept WHERE s_retail IS NULL
  UNION ALL SELECT 'bottles_sold', sale_bottles FROM kept WHERE bottles_sold IS NULL
  UNION ALL SELECT 'revenue', sale_dollars FROM kept WHERE revenue IS NULL
  UNION ALL SELECT 'volume_liters_sold', sale_liters FROM kept WHERE volume_liters_sold IS NULL
  UNION ALL SELECT 'volume_gallons_sold', sale_gallons FROM kept WHERE volume_gallons_sold IS NULL
)
SELECT column_name, raw_value, count(*) AS lines FROM lost WHERE raw_value IS NOT NULL GROUP BY ALL
