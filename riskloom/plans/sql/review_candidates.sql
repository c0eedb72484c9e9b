-- Next alerts to review: model-flagged or critical/high, else all; newest 100.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY id) AS rn FROM alert_store
), clean AS (
  SELECT * EXCLUDE (rn, severity),
         CASE WHEN coalesce(lower(severity), 'unknown') IN ('critical', 'high', 'medium', 'low', 'none', 'unknown')
              THEN coalesce(lower(severity), 'unknown') ELSE 'unknown' END AS severity,
         make_timestamp(CAST(round("timestamp" * 1000000.0) AS BIGINT)) AS ts
  FROM ranked WHERE rn = 1
), c AS (
  SELECT *, coalesce(is_fraud_ml = 1 OR severity IN ('critical', 'high'), false) AS cand FROM clean
), k AS (
  SELECT * FROM c WHERE cand OR NOT EXISTS (SELECT 1 FROM c WHERE cand)
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, id ASC) AS INTEGER) AS rank,
       id, transaction_id, ts, type, amount, ml_score, severity
FROM k ORDER BY ts DESC NULLS LAST, id ASC LIMIT 100
