-- Newest stored alert per transaction id with copy counts.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS occurrences
  FROM alert_store
), d AS (
  SELECT transaction_id, count(DISTINCT "timestamp") AS distinct_times FROM alert_store GROUP BY transaction_id
)
SELECT r.transaction_id, id, "timestamp", ml_score, severity, CAST(occurrences AS BIGINT) AS occurrences,
       CAST(d.distinct_times AS BIGINT) AS distinct_times
FROM r JOIN d ON r.transaction_id IS NOT DISTINCT FROM d.transaction_id
WHERE rn = 1
