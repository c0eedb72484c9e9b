-- Newest 300 clean alerts with an event time.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY id) AS rn FROM alert_store
), clean AS (
  SELECT * EXCLUDE (rn, severity),
         CASE WHEN coalesce(lower(severity), 'unknown') IN ('critical', 'high', 'medium', 'low', 'none', 'unknown')
              THEN coalesce(lower(severity), 'unknown') ELSE 'unknown' END AS severity,
         make_timestamp(CAST(round("timestamp" * 1000000.0) AS BIGINT)) AS ts
  FROM ranked WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, id DESC) AS INTEGER) AS rank,
       ts, transaction_id, type, amount, ml_score, severity
FROM clean WHERE ts IS NOT NULL ORDER BY ts DESC, id DESC LIMIT 300
