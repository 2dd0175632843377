SELECT payment_id, version, order_id, amount,
    previous_state AS from_status, state AS to_status, source_time AS changed_at, ms_in_previous
FROM status_spells
WHERE source_table = 'payments'
