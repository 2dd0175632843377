SELECT * FROM cur_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY version DESC, ingested_at DESC) = 1
