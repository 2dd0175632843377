SELECT * FROM cur_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY version DESC, ingested_at DESC) = 1
