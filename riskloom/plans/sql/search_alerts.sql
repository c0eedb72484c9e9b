-- Newest 200 clean alerts matching the analyst search.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY id) AS rn FROM alert_store
), clean AS (
  SELECT * EXCLUDE (rn, severity),
         CASE WHEN coalesce(lower(severity), 'unknown') IN ('critical', 'high', 'medium', 'low', 'none', 'unknown')
              THEN coalesce(lower(severity), 'unknown') ELSE 'unknown' END AS severity,
         make_timestamp(CAST(round("timestamp" * 1000000.0) AS BIGINT)) AS ts
  FROM ranked WHERE rn = 1
), m AS (
  SELECT * FROM clean
  WHERE coalesce(regexp_matches(transaction_id, 'txn_1[0-9]*7', 'i'), false)
    AND ml_score >= 0.7 AND type IN ('TRANSFER', 'CASH_OUT')
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, id ASC) AS INTEGER) AS rank,
       id, transaction_id, ts, type, amount, ml_score, severity, is_fraud_ml, is_fraud_true
FROM m ORDER BY ts DESC NULLS LAST, id ASC LIMIT 200
