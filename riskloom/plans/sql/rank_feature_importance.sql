-- Ranked feature importances per saved model, with the top-quartile mark.
WITH p AS (
  SELECT model_id, unnest(encoded_names) AS feature, unnest(importances) AS importance FROM model_catalog
)
SELECT model_id, feature, importance,
       CAST(row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS INTEGER) AS rank,
       importance >= quantile_cont(importance, 0.75) OVER (PARTITION BY model_id) AS top_quartile
FROM p
