-- Rule-based label per distinct card transaction.
SELECT DISTINCT transaction_id, amount, device_type, merchant,
       CASE WHEN coalesce(amount > 3000, false) OR coalesce(device_type = 'Desktop', false) THEN 1 ELSE 0 END AS weak_label
FROM card_events
