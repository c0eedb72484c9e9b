-- Step-wise area under the precision-recall curve.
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
), per AS (
  SELECT s AS threshold, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg,
         count(*) AS at_score
  FROM scored GROUP BY s
), cum AS (
  SELECT *, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
         row_number() OVER (ORDER BY threshold DESC) AS point
  FROM per
), tot AS (
  SELECT sum(pos) AS p, sum(neg) AS n FROM per
)
SELECT CASE WHEN p > 0 THEN (SELECT sum(pos / p * (tp / (tp + fp))) FROM cum) END::DOUBLE AS ap FROM tot
