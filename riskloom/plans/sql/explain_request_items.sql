-- Validated /explain requests with probability, decision, risk level, Shapley contributions and sentences.
WITH r AS (
  SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS o
  FROM score_requests WHERE endpoint = '/explain'
), checked AS (
  SELECT request_id, o, CASE WHEN o IS NULL THEN 'bad_json' ELSE CASE
      WHEN o IS NULL OR json_type(o, '$.type') IS NULL OR json_type(o, '$.type') = 'NULL' THEN 'missing_type'
      WHEN json_type(o, '$.type') <> 'VARCHAR' THEN 'invalid_type'
      WHEN json_type(o, '$.amount') IS NULL OR json_type(o, '$.amount') = 'NULL' THEN 'missing_amount'
      WHEN TRY_CAST(o ->> '$.amount' AS DOUBLE) IS NULL OR json_type(o, '$.amount') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_amount'
      WHEN json_type(o, '$.oldbalanceOrg') IS NULL OR json_type(o, '$.oldbalanceOrg') = 'NULL' THEN 'missing_oldbalanceOrg'
      WHEN TRY_CAST(o ->> '$.oldbalanceOrg' AS DOUBLE) IS NULL OR json_type(o, '$.oldbalanceOrg') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_oldbalanceOrg'
      WHEN json_type(o, '$.newbalanceOrig') IS NULL OR json_type(o, '$.newbalanceOrig') = 'NULL' THEN 'missing_newbalanceOrig'
      WHEN TRY_CAST(o ->> '$.newbalanceOrig' AS DOUBLE) IS NULL OR json_type(o, '$.newbalanceOrig') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_newbalanceOrig'
      WHEN json_type(o, '$.oldbalanceDest') IS NULL OR json_type(o, '$.oldbalanceDest') = 'NULL' THEN 'missing_oldbalanceDest'
      WHEN TRY_CAST(o ->> '$.oldbalanceDest' AS DOUBLE) IS NULL OR json_type(o, '$.oldbalanceDest') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_oldbalanceDest'
      WHEN json_type(o, '$.newbalanceDest') IS NULL OR json_type(o, '$.newbalanceDest') = 'NULL' THEN 'missing_newbalanceDest'
      WHEN TRY_CAST(o ->> '$.newbalanceDest' AS DOUBLE) IS NULL OR json_type(o, '$.newbalanceDest') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_newbalanceDest'
    END END AS reason
  FROM r
), e AS (
  SELECT request_id, o ->> '$.type' AS type, TRY_CAST(o ->> '$.amount' AS DOUBLE) AS amount,
         TRY_CAST(o ->> '$.oldbalanceOrg' AS DOUBLE) AS oldbalanceOrg, TRY_CAST(o ->> '$.newbalanceOrig' AS DOUBLE) AS newbalanceOrig,
         TRY_CAST(o ->> '$.oldbalanceDest' AS DOUBLE) AS oldbalanceDest, TRY_CAST(o ->> '$.newbalanceDest' AS DOUBLE) AS newbalanceDest
  FROM checked WHERE reason IS NULL
), complete AS (
  SELECT * FROM alert_store
  WHERE type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL
    AND NOT isnan(oldbalanceOrg) AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
    AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest) AND newbalanceDest IS NOT NULL
    AND NOT isnan(newbalanceDest)
), bg AS (
  SELECT type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest FROM complete ORDER BY id LIMIT 100
), mixed AS (
  SELECT e.request_id, m.mask,
         CASE WHEN m.mask & 1 > 0 THEN e.type ELSE bg.type END AS t,
         CASE WHEN m.mask & 2 > 0 THEN e.amount ELSE bg.amount END AS a,
         CASE WHEN m.mask & 4 > 0 THEN e.oldbalanceOrg ELSE bg.oldbalanceOrg END AS oo,
         CASE WHEN m.mask & 8 > 0 THEN e.newbalanceOrig ELSE bg.newbalanceOrig END AS no,
         CASE WHEN m.mask & 16 > 0 THEN e.oldbalanceDest ELSE bg.oldbalanceDest END AS od
  FROM e, range(64) m(mask), bg
), v AS (
  SELECT request_id AS id, mask, avg(CAST((CASE WHEN t IN ('TRANSFER', 'CASH_OUT') THEN 40 ELSE 0 END)
                            + (CASE WHEN oo = a AND no = 0 THEN 90 ELSE 0 END)
                            + least(floor(a / 5000), 50)
                            + (CASE WHEN od = 0 THEN 20 ELSE 0 END) AS DOUBLE) / 200) AS v
  FROM mixed GROUP BY request_id, mask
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
), records AS (
SELECT pred.id AS request_id,
       CAST(round(CAST(p AS DECIMAL(24, 12)), 4) AS DOUBLE) AS fraud_probability,
       p >= 0.9 AS is_fraud,
       CASE WHEN p >= 0.9 THEN 'CRITICAL' WHEN p >= 0.7 THEN 'HIGH' WHEN p >= 0.5 THEN 'MEDIUM'
            WHEN p >= 0.3 THEN 'LOW' ELSE 'MINIMAL' END AS risk_level,
       list({'feature': feature, 'value': value} ORDER BY rn) AS contributions,
       list(printf('%s %s fraud risk by %.4f', feature, CASE WHEN value > 0 THEN 'increases' ELSE 'decreases' END,
                   abs(value)) ORDER BY rn) AS explanation
FROM pred JOIN items USING (id)
GROUP BY pred.id, p
)
SELECT c.request_id, CASE WHEN c.o IS NULL THEN NULL ELSE c.o ->> '$.transaction_id' END AS transaction_id,
       c.reason AS reject_reason, rec.fraud_probability, rec.is_fraud, rec.risk_level, rec.contributions, rec.explanation
FROM checked c LEFT JOIN records rec ON rec.request_id = c.request_id
