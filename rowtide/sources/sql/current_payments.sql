SELECT * FROM cur_payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY version DESC, ingested_at DESC) = 1
