-- First stored copy per transaction id and event time.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY id) AS rn,
         count(*) OVER (PARTITION BY transaction_id, "timestamp") AS copies
  FROM alert_store
)
SELECT id, transaction_id, "timestamp", severity, ml_score, CAST(copies AS BIGINT) AS copies FROM r WHERE rn = 1
