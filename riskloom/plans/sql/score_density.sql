-- Score density per class over its own range in 50 bins, empty bins included.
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
), b0 AS (
  SELECT y AS label, min(s) AS lo0, max(s) AS hi0, count(*) AS n FROM scored GROUP BY y
), b AS (
  SELECT label, n, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM b0
), bw AS (SELECT *, (hi - lo) / 50 AS w FROM b),
k0 AS (
  SELECT bw.label, s, lo, w, least(greatest(CAST(floor((s - lo) / w) AS INTEGER), 0), 49) AS k FROM scored JOIN bw ON scored.y = bw.label
), k1 AS (
  SELECT *, CASE WHEN s < lo + k * w THEN k - 1 ELSE k END AS k1 FROM k0
), k2 AS (
  SELECT label, CASE WHEN k1 < 49 AND s >= lo + (k1 + 1) * w THEN k1 + 1 ELSE k1 END AS bin FROM k1
), c AS (SELECT label, bin, count(*) AS rows FROM k2 GROUP BY ALL),
spine AS (SELECT bw.*, r.bin FROM bw, range(0, 50) r(bin))
SELECT CAST(spine.label AS INTEGER) AS label, CAST(spine.bin AS INTEGER) AS bin, lo + spine.bin * w AS bin_start,
       lo + (spine.bin + 1) * w AS bin_end, CAST(coalesce(rows, 0) AS BIGINT) AS rows,
       coalesce(rows, 0) / (n * w) AS density
FROM spine LEFT JOIN c ON spine.label = c.label AND spine.bin = c.bin
