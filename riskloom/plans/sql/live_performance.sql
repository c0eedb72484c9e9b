-- Model flag against truth over labelled stored alerts.
WITH counts AS (
  SELECT count(*) FILTER (WHERE is_fraud_ml = 1 AND is_fraud_true = 1) AS tp,
         count(*) FILTER (WHERE is_fraud_ml = 1 AND is_fraud_true = 0) AS fp,
         count(*) FILTER (WHERE is_fraud_ml = 0 AND is_fraud_true = 0) AS tn,
         count(*) FILTER (WHERE is_fraud_ml = 0 AND is_fraud_true = 1) AS fn
  FROM alert_store WHERE is_fraud_true IS NOT NULL
), r AS (
  SELECT *, tp + fp + tn + fn AS total, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rc
  FROM counts
), perf AS (
  SELECT CAST(total AS BIGINT) AS total_predictions, CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
         CAST(tn AS BIGINT) AS true_negatives, CAST(fn AS BIGINT) AS false_negatives, round(p, 4) AS precision,
         round(rc, 4) AS recall, round(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END, 4) AS f1_score,
         round(CASE WHEN total > 0 THEN (tp + tn) / total ELSE 0 END, 4) AS accuracy
  FROM r WHERE total > 0
)
SELECT * FROM perf
