SELECT * FROM cur_refunds
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY version DESC, ingested_at DESC) = 1
