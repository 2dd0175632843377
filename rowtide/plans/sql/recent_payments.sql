SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, payment_id) AS list_position,
    * EXCLUDE (created_at)
FROM fact_payments
QUALIFY list_position <= 30
