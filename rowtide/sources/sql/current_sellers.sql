SELECT * FROM cur_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY version DESC, ingested_at DESC) = 1
