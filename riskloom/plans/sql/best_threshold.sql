-- Coarse-grid threshold with the highest F1, ties to the lowest.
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
), grid AS (
  SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(10, 91, 10) r(k)
), c AS (
  SELECT threshold, count(*) FILTER (WHERE s >= threshold) AS flagged,
         count(*) FILTER (WHERE s >= threshold AND y = 1) AS tp,
         (SELECT count(*) FROM scored WHERE y = 1) AS pos
  FROM grid LEFT JOIN scored ON true GROUP BY threshold
), m AS (
  SELECT threshold, CASE WHEN flagged > 0 THEN tp / flagged ELSE 0 END AS precision,
         CASE WHEN pos > 0 THEN tp / pos ELSE 0 END AS recall FROM c
)
SELECT threshold, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m ORDER BY f1 DESC, threshold ASC LIMIT 1
