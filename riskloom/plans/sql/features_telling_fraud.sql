-- Greatest gap between the shares of fraud and of legitimate rows at or below a value; for types, half the summed gaps.
WITH rows AS (
  SELECT type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, isFraud AS f, 1 - isFraud AS l
  FROM txn_history
  WHERE isFraud IN (0, 1) AND type IS NOT NULL AND NOT isnan(amount) AND NOT isnan(oldbalanceOrg)
    AND NOT isnan(newbalanceOrig) AND NOT isnan(oldbalanceDest) AND NOT isnan(newbalanceDest)
), total AS (
  SELECT CAST(sum(l) AS BIGINT) AS legitimate_rows, CAST(sum(f) AS BIGINT) AS fraud_rows FROM rows
), long AS (
  UNPIVOT rows ON amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest INTO NAME feature VALUE value
), below AS (
  SELECT feature, sum(sum(f)) OVER w AS f, sum(sum(l)) OVER w AS l
  FROM long GROUP BY feature, value WINDOW w AS (PARTITION BY feature ORDER BY value)
), types AS (
  SELECT sum(f) AS f, sum(l) AS l FROM rows GROUP BY type
)
SELECT feature, legitimate_rows, fraud_rows, max(abs(f / fraud_rows - l / legitimate_rows)) AS distance
FROM below, total GROUP BY ALL
UNION ALL
SELECT 'type', legitimate_rows, fraud_rows, sum(abs(f / fraud_rows - l / legitimate_rows)) / 2
FROM types, total GROUP BY ALL
