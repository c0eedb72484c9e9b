-- Report view of every stored alert.
SELECT id, transaction_id AS transaction,
       strftime(make_timestamp(CAST(floor("timestamp") AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS time,
       type,
       CASE WHEN amount IS NULL THEN 'N/A' ELSE '$' || format('{:,.2f}', amount) END AS amount_text,
       ml_score AS fraud_score, upper(severity) AS risk_level,
       CASE is_fraud_ml WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'N/A' END AS ai_flagged,
       CASE rule_flag WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'N/A' END AS rule_triggered,
       CASE is_fraud_final WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'N/A' END AS fraud_alert,
       CASE is_fraud_true WHEN 1 THEN 'FRAUD' WHEN 0 THEN 'LEGIT' ELSE 'N/A' END AS confirmed
FROM alert_store
