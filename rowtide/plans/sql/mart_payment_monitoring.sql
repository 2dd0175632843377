SELECT payment_status, count(*) AS payment_count, sum(amount) AS payment_amount,
    max(updated_at) AS latest_status_update
FROM fact_payments
GROUP BY ALL
