-- Per-class training weights n / (2 * rows) over complete labelled ledger rows.
WITH r AS (
  SELECT CAST(isFraud AS INTEGER) AS isFraud FROM txn_history
  WHERE type IS NOT NULL AND isFraud IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
    AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig) AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
    AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
)
SELECT isFraud, CAST(count(*) AS BIGINT) AS rows, sum(count(*)) OVER () / (2.0 * count(*)) AS weight FROM r GROUP BY isFraud
