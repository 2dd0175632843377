SELECT coalesce(payment_status, '') AS payment_status, count(*) AS payment_count,
    coalesce(sum(amount), 0) AS payment_amount, max(updated_at) AS latest_status_update
FROM latest_changes
WHERE source_table = 'payments' AND is_deleted = 0
GROUP BY ALL
