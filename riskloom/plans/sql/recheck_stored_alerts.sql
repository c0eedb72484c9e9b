-- Stored alerts whose flags, decision or severity disagree with the rules.
WITH e AS (
  SELECT *,
         CAST(ml_score >= 0.6 AS INTEGER) AS x_ml,
         CAST(amount > 400000 AS INTEGER) AS x_high,
         CAST(type IN ('TRANSFER', 'CASH_OUT') AND oldbalanceOrg = 0 AND newbalanceOrig = 0 AND amount > 50000 AS INTEGER) AS x_zero
  FROM alert_store
), e2 AS (
  SELECT *, CAST(x_high = 1 OR x_zero = 1 AS INTEGER) AS x_rule FROM e
), e3 AS (
  SELECT *, CAST(x_ml = 1 OR x_rule = 1 AS INTEGER) AS x_final, ml_score + 0.3 * x_high + 0.2 * x_zero AS x_anom FROM e2
), e4 AS (
  SELECT *, CASE WHEN x_final = 1 AND (ml_score >= 0.9 OR x_high = 1) THEN 'critical'
                 WHEN x_final = 1 AND (ml_score >= 0.6 OR x_rule = 1) THEN 'high'
                 WHEN x_final = 1 AND ml_score >= 0.4 THEN 'medium'
                 WHEN x_final = 1 THEN 'low' ELSE 'none' END AS x_sev
  FROM e3
), m AS (
  SELECT id, transaction_id, severity AS stored_severity, x_sev AS expected_severity,
         list_filter([
           CASE WHEN is_fraud_ml IS DISTINCT FROM x_ml THEN 'is_fraud_ml' END,
           CASE WHEN high_amount_flag IS DISTINCT FROM x_high THEN 'high_amount_flag' END,
           CASE WHEN zero_balance_mismatch IS DISTINCT FROM x_zero THEN 'zero_balance_mismatch' END,
           CASE WHEN rule_flag IS DISTINCT FROM x_rule THEN 'rule_flag' END,
           CASE WHEN is_fraud_final IS DISTINCT FROM x_final THEN 'is_fraud_final' END,
           CASE WHEN lower(trim(severity)) IS DISTINCT FROM x_sev THEN 'severity' END,
           CASE WHEN NOT coalesce((anomaly_score IS NULL AND x_anom IS NULL) OR abs(anomaly_score - x_anom) <= 1e-9, false)
                THEN 'anomaly_score' END
         ], lambda x: x IS NOT NULL) AS mismatches
  FROM e4
)
SELECT id, transaction_id, mismatches, stored_severity, expected_severity FROM m WHERE len(mismatches) > 0
