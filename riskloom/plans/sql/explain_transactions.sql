-- Explanation records of the review candidates: probability, decision, risk level,
-- contributions sorted by absolute value and one sentence per feature.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY id) AS rn FROM alert_store
), clean AS (
  SELECT * EXCLUDE (rn, severity),
         CASE WHEN coalesce(lower(severity), 'unknown') IN ('critical', 'high', 'medium', 'low', 'none', 'unknown')
              THEN coalesce(lower(severity), 'unknown') ELSE 'unknown' END AS severity,
         make_timestamp(CAST(round("timestamp" * 1000000.0) AS BIGINT)) AS ts
  FROM ranked WHERE rn = 1
), c AS (
  SELECT *, coalesce(is_fraud_ml = 1 OR severity IN ('critical', 'high'), false) AS cand FROM clean
), k AS (
  SELECT * FROM c WHERE cand OR NOT EXISTS (SELECT 1 FROM c WHERE cand)
  ORDER BY ts DESC NULLS LAST, id ASC LIMIT 100
), complete AS (
  SELECT * FROM alert_store
  WHERE type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL
    AND NOT isnan(oldbalanceOrg) AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
    AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest) AND newbalanceDest IS NOT NULL
    AND NOT isnan(newbalanceDest)
), e AS (
  SELECT * FROM k
  WHERE type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL
    AND NOT isnan(oldbalanceOrg) AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
    AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest) AND newbalanceDest IS NOT NULL
    AND NOT isnan(newbalanceDest)
), bg AS (
  SELECT type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest FROM complete ORDER BY id LIMIT 100
), mixed AS (
  SELECT e.id, m.mask,
         CASE WHEN m.mask & 1 > 0 THEN e.type ELSE bg.type END AS t,
         CASE WHEN m.mask & 2 > 0 THEN e.amount ELSE bg.amount END AS a,
         CASE WHEN m.mask & 4 > 0 THEN e.oldbalanceOrg ELSE bg.oldbalanceOrg END AS oo,
         CASE WHEN m.mask & 8 > 0 THEN e.newbalanceOrig ELSE bg.newbalanceOrig END AS no,
         CASE WHEN m.mask & 16 > 0 THEN e.oldbalanceDest ELSE bg.oldbalanceDest END AS od
  FROM e, range(64) m(mask), bg
), v AS (
  SELECT id, mask, avg(CAST((CASE WHEN t IN ('TRANSFER', 'CASH_OUT') THEN 40 ELSE 0 END)
                            + (CASE WHEN oo = a AND no = 0 THEN 90 ELSE 0 END)
                            + least(floor(a / 5000), 50)
                            + (CASE WHEN od = 0 THEN 20 ELSE 0 END) AS DOUBLE) / 200) AS v
  FROM mixed GROUP BY id, mask
), feats AS (
  SELECT * FROM (VALUES (0, 'type'), (1, 'amount'), (2, 'oldbalanceOrg'), (3, 'newbalanceOrig'),
                        (4, 'oldbalanceDest'), (5, 'newbalanceDest')) f(i, feature)
), w AS (
  SELECT * FROM (VALUES (0, 1.0 / 6), (1, 1.0 / 30), (2, 1.0 / 60), (3, 1.0 / 60), (4, 1.0 / 30), (5, 1.0 / 6)) x(k, weight)
), terms AS (
  SELECT s.id, f.feature, w.weight * (wi.v - s.v) AS term
  FROM v s JOIN feats f ON (s.mask >> f.i) & 1 = 0
  JOIN v wi ON wi.id = s.id AND wi.mask = s.mask | (1 << f.i)
  JOIN w ON w.k = bit_count(s.mask)
), phis AS (
  SELECT t.id, f.i, t.feature,
         CAST(round(CAST(round(sum(t.term), 12) AS DECIMAL(24, 12)), 4) AS DOUBLE) + 0.0 AS value
  FROM terms t JOIN feats f ON f.feature = t.feature GROUP BY t.id, f.i, t.feature
), pred AS (
  SELECT id, v AS p FROM v WHERE mask = 63
), items AS (
  SELECT id, i, feature, value, row_number() OVER (PARTITION BY id ORDER BY abs(value) DESC, i) AS rn FROM phis
)
SELECT pred.id,
       CAST(round(CAST(p AS DECIMAL(24, 12)), 4) AS DOUBLE) AS fraud_probability,
       p >= 0.9 AS is_fraud,
       CASE WHEN p >= 0.9 THEN 'CRITICAL' WHEN p >= 0.7 THEN 'HIGH' WHEN p >= 0.5 THEN 'MEDIUM'
            WHEN p >= 0.3 THEN 'LOW' ELSE 'MINIMAL' END AS risk_level,
       list({'feature': feature, 'value': value} ORDER BY rn) AS contributions,
       list(printf('%s %s fraud risk by %.4f', feature, CASE WHEN value > 0 THEN 'increases' ELSE 'decreases' END,
                   abs(value)) ORDER BY rn) AS explanation
FROM pred JOIN items USING (id)
GROUP BY pred.id, p
