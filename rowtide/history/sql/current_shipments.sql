SELECT * FROM cur_shipments
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY version DESC, ingested_at DESC) = 1
