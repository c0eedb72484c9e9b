-- Every combination of settings against every labelled ledger row.
WITH scored AS (
  SELECT amount, isFraud,
         (CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 40 ELSE 0 END
          + CASE WHEN oldbalanceOrg = amount AND newbalanceOrig = 0 THEN 90 ELSE 0 END
          + least(floor(amount / 5000), 50)
          + CASE WHEN oldbalanceDest = 0 THEN 20 ELSE 0 END) / 200.0 AS score,
         type IN ('TRANSFER', 'CASH_OUT') AND oldbalanceOrg = 0 AND newbalanceOrig = 0 AS emptied
  FROM txn_history
  WHERE isFraud IN (0, 1) AND type IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
    AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig) AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
    AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
), settings AS (
  SELECT t.threshold, h.high_amount, z.zero_balance
  FROM (VALUES (0.3::DOUBLE), (0.6), (0.9)) t(threshold), (VALUES (200000::DOUBLE), (400000), (800000)) h(high_amount),
       (VALUES (25000::DOUBLE), (50000), (100000)) z(zero_balance)
), judged AS (
  SELECT s.*, r.amount, r.isFraud,
         r.score >= s.threshold OR r.amount > s.high_amount OR (r.emptied AND r.amount > s.zero_balance) AS alert
  FROM settings s, scored r
), counted AS (
  SELECT threshold, high_amount, zero_balance, count(*) FILTER (alert) AS alerts,
         count(*) FILTER (alert AND isFraud = 1) AS caught, count(*) FILTER (NOT alert AND isFraud = 1) AS missed,
         coalesce(sum(amount) FILTER (NOT alert AND isFraud = 1), 0) AS missed_amount
  FROM judged GROUP BY ALL
), rated AS (
  SELECT *, CASE WHEN alerts = 0 THEN 0 ELSE caught / alerts::DOUBLE END AS precision,
         CASE WHEN caught + missed = 0 THEN 0 ELSE caught / (caught + missed)::DOUBLE END AS recall
  FROM counted
), f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM rated
)
SELECT threshold, high_amount, zero_balance, alerts, caught, missed, precision, recall, f1, missed_amount,
       row_number() OVER (ORDER BY f1 DESC, alerts, threshold, high_amount, zero_balance) = 1 AS best
FROM f
