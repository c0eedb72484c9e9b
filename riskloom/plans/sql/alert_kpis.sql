-- Headline figures over clean alerts.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "timestamp" ORDER BY id) AS rn FROM alert_store
), clean AS (
  SELECT * EXCLUDE (rn, severity),
         CASE WHEN coalesce(lower(severity), 'unknown') IN ('critical', 'high', 'medium', 'low', 'none', 'unknown')
              THEN coalesce(lower(severity), 'unknown') ELSE 'unknown' END AS severity,
         make_timestamp(CAST(round("timestamp" * 1000000.0) AS BIGINT)) AS ts
  FROM ranked WHERE rn = 1
)
SELECT CAST(count(*) AS BIGINT) AS alerts,
       round(avg(ml_score), 3) AS mean_score,
       CAST(count(*) FILTER (WHERE ml_score >= 0.9) AS BIGINT) AS high_score,
       sum(amount) AS alert_amount,
       CAST(count(*) FILTER (WHERE severity = 'critical') AS BIGINT) AS critical,
       CAST(sum(rule_flag) AS BIGINT) AS rule_hits
FROM clean
