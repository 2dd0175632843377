SELECT * FROM cur_inventory
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY version DESC, ingested_at DESC) = 1
