-- Clean alerts per 0.05-wide score bin and severity.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY id) AS rn FROM alert_store
), clean AS (
  SELECT * EXCLUDE (rn, severity),
         CASE WHEN coalesce(lower(severity), 'unknown') IN ('critical', 'high', 'medium', 'low', 'none', 'unknown')
              THEN coalesce(lower(severity), 'unknown') ELSE 'unknown' END AS severity,
         make_timestamp(CAST(round("timestamp" * 1000000.0) AS BIGINT)) AS ts
  FROM ranked WHERE rn = 1
), binned AS (
  SELECT severity, least(greatest(CAST(floor(CAST(ml_score AS DECIMAL(20, 6)) * 20) AS INTEGER), 0), 19) AS k
  FROM clean WHERE ml_score IS NOT NULL
)
SELECT CAST(k AS DOUBLE) / 20 AS bin_start, CAST(k + 1 AS DOUBLE) / 20 AS bin_end, severity,
       CAST(count(*) AS BIGINT) AS alerts
FROM binned GROUP BY k, severity
