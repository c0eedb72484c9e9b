-- Distinct non-NULL alert types.
SELECT DISTINCT type FROM alert_store WHERE type IS NOT NULL
