-- Alerts, confirmed fraud and model flags per minute of event time.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY id) AS rn FROM alert_store
), clean AS (
  SELECT * EXCLUDE (rn, severity),
         CASE WHEN coalesce(lower(severity), 'unknown') IN ('critical', 'high', 'medium', 'low', 'none', 'unknown')
              THEN coalesce(lower(severity), 'unknown') ELSE 'unknown' END AS severity,
         make_timestamp(CAST(round("timestamp" * 1000000.0) AS BIGINT)) AS ts
  FROM ranked WHERE rn = 1
)
SELECT date_trunc('minute', ts) AS minute, CAST(count(transaction_id) AS BIGINT) AS alerts,
       CAST(coalesce(sum(is_fraud_true), 0) AS BIGINT) AS true_fraud,
       CAST(coalesce(sum(is_fraud_ml), 0) AS BIGINT) AS ml_flagged
FROM clean WHERE ts IS NOT NULL GROUP BY 1
