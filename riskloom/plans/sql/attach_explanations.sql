-- Every stored alert with its cached note, if any.
SELECT a.id, a.transaction_id, n.explanation, n.shap_values, n.generated_at
FROM alert_store a LEFT JOIN note_cache n ON a.transaction_id = n.transaction_id
