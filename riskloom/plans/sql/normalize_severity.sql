-- Stored severity reduced to the vocabulary, strictly and leniently.
SELECT id,
       CASE WHEN coalesce(lower(severity), 'unknown') IN ('critical', 'high', 'medium', 'low', 'none', 'unknown')
            THEN coalesce(lower(severity), 'unknown') ELSE 'unknown' END AS severity,
       coalesce(lower(severity), 'unknown') AS severity_lenient
FROM alert_store
