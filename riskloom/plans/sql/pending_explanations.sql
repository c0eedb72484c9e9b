-- Alert transaction ids without a usable analyst note.
SELECT transaction_id, CAST(count(*) AS BIGINT) AS alerts, max(created_at) AS latest
FROM alert_store a
WHERE NOT EXISTS (SELECT 1 FROM note_cache n WHERE n.transaction_id = a.transaction_id
                  AND length(trim(n.explanation)) > 0)
GROUP BY transaction_id
