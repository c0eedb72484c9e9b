-- Newest 100 stored alerts by event time.
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, transaction_id, "timestamp", type, amount, ml_score, severity
FROM alert_store ORDER BY "timestamp" DESC NULLS LAST, id DESC LIMIT 100
