-- Alerts and mean score per service risk level.
SELECT CASE WHEN ml_score >= 0.9 THEN 'CRITICAL' WHEN ml_score >= 0.7 THEN 'HIGH' WHEN ml_score >= 0.5 THEN 'MEDIUM'
            WHEN ml_score >= 0.3 THEN 'LOW' ELSE 'MINIMAL' END AS risk_level,
       CAST(count(*) AS BIGINT) AS alerts, avg(ml_score) AS mean_score
FROM alert_store GROUP BY 1
