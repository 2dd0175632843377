SELECT * FROM cur_stock_movements
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY version DESC, ingested_at DESC) = 1
