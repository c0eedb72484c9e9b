-- Alert count and amount per type and severity over clean alerts.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY id) AS rn FROM alert_store
), clean AS (
  SELECT * EXCLUDE (rn, severity),
         CASE WHEN coalesce(lower(severity), 'unknown') IN ('critical', 'high', 'medium', 'low', 'none', 'unknown')
              THEN coalesce(lower(severity), 'unknown') ELSE 'unknown' END AS severity,
         make_timestamp(CAST(round("timestamp" * 1000000.0) AS BIGINT)) AS ts
  FROM ranked WHERE rn = 1
)
SELECT type, severity, CAST(count(*) AS BIGINT) AS alerts, sum(amount) AS amount
FROM clean GROUP BY type, severity
