-- Per-class precision, recall, F1 and support at threshold 0.9, with averages.
WITH g0 AS (
  SELECT *,
         CAST((CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 40 ELSE 0 END)
            + (CASE WHEN oldbalanceOrg = amount AND newbalanceOrig = 0 THEN 90 ELSE 0 END)
            + least(floor(amount / 5000), 50)
            + (CASE WHEN oldbalanceDest = 0 THEN 20 ELSE 0 END) AS DOUBLE) / 200 AS ml_score
  FROM txn_history
  WHERE type IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount)
    AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
    AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
    AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
    AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
), g1 AS (
  SELECT *, CAST(ml_score >= 0.6 AS INTEGER) AS is_fraud_ml,
         CAST(amount > 400000 AS INTEGER) AS high_amount_flag,
         CAST(type IN ('TRANSFER', 'CASH_OUT') AND oldbalanceOrg = 0 AND newbalanceOrig = 0 AND amount > 50000 AS INTEGER)
           AS zero_balance_mismatch
  FROM g0
), g2 AS (
  SELECT *, CAST(high_amount_flag = 1 OR zero_balance_mismatch = 1 AS INTEGER) AS rule_flag FROM g1
), graded AS (
  SELECT *, ml_score + 0.3 * high_amount_flag + 0.2 * zero_balance_mismatch AS anomaly_score,
         CAST(is_fraud_ml = 1 OR rule_flag = 1 AS INTEGER) AS is_fraud_final,
         CASE WHEN NOT (is_fraud_ml = 1 OR rule_flag = 1) THEN 'none'
              WHEN ml_score >= 0.9 OR high_amount_flag = 1 THEN 'critical'
              WHEN ml_score >= 0.6 OR rule_flag = 1 THEN 'high'
              WHEN ml_score >= 0.4 THEN 'medium' ELSE 'low' END AS severity
  FROM g2
), scored AS (
  SELECT isFraud AS y, ml_score AS s, rule_flag FROM graded WHERE isFraud IS NOT NULL
), c AS (
  SELECT count(*) FILTER (WHERE y = 1 AND s >= 0.9) AS tp, count(*) FILTER (WHERE y = 0 AND s >= 0.9) AS fp,
         count(*) FILTER (WHERE y = 1 AND s < 0.9) AS fn, count(*) FILTER (WHERE y = 0 AND s < 0.9) AS tn
  FROM scored
), r AS (
  SELECT *, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS n
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
         CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM r
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
       CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END, CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, n FROM f
