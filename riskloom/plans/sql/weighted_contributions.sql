-- Top six importance-weighted contributions per complete alert under model rf-v1's encoding.
WITH m AS (
  SELECT * FROM model_catalog WHERE model_id = 'rf-v1'
), a AS (
  SELECT * FROM alert_store
  WHERE type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL
    AND NOT isnan(oldbalanceOrg) AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
    AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest) AND newbalanceDest IS NOT NULL
    AND NOT isnan(newbalanceDest)
), e AS (
  SELECT a.id, a.transaction_id, a.type, a.amount, a.oldbalanceOrg, a.newbalanceOrig, a.oldbalanceDest,
         a.newbalanceDest, m.numerical, m.scaler_mean, m.scaler_std,
         unnest(m.encoded_names) AS name, unnest(m.importances) AS w, unnest(range(length(m.encoded_names))) AS pos
  FROM a, m
), v AS (
  SELECT id, transaction_id, name, pos,
         round(w * abs(CASE WHEN list_position(numerical, name) > 0 THEN
           ((CASE name WHEN 'amount' THEN amount WHEN 'oldbalanceOrg' THEN oldbalanceOrg
                       WHEN 'newbalanceOrig' THEN newbalanceOrig WHEN 'oldbalanceDest' THEN oldbalanceDest
                       ELSE newbalanceDest END) - scaler_mean[list_position(numerical, name)])
           / scaler_std[list_position(numerical, name)]
           ELSE CASE WHEN type = substr(name, 6) THEN 1.0 ELSE 0.0 END END), 4) AS value
  FROM e
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY value DESC, pos) AS rn FROM v
)
SELECT id, transaction_id, list({'feature': name, 'value': value} ORDER BY rn) AS top_features
FROM r WHERE rn <= 6 GROUP BY id, transaction_id
