-- Live performance over every hour that starts at a full quarter of an hour.
WITH t AS (
  SELECT is_fraud_ml, is_fraud_true, make_timestamp(
    CAST((floor(round("timestamp" * 1000000.0) / 900000000) - back) * 900000000 AS BIGINT)) AS window_start
  FROM alert_store, range(4) AS quarters(back)
  WHERE is_fraud_true IS NOT NULL AND "timestamp" IS NOT NULL
), counts AS (
  SELECT window_start,
         count(*) FILTER (WHERE is_fraud_ml = 1 AND is_fraud_true = 1) AS tp,
         count(*) FILTER (WHERE is_fraud_ml = 1 AND is_fraud_true = 0) AS fp,
         count(*) FILTER (WHERE is_fraud_ml = 0 AND is_fraud_true = 0) AS tn,
         count(*) FILTER (WHERE is_fraud_ml = 0 AND is_fraud_true = 1) AS fn
  FROM t GROUP BY window_start
), r AS (
  SELECT *, tp + fp + tn + fn AS total, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rc
  FROM counts
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, total AS total_predictions, tp AS true_positives,
       fp AS false_positives, tn AS true_negatives, fn AS false_negatives, round(p, 4) AS precision,
       round(rc, 4) AS recall, round(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END, 4) AS f1_score,
       round(CASE WHEN total > 0 THEN (tp + tn) / total ELSE 0 END, 4) AS accuracy
FROM r
