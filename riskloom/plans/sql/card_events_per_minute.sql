-- Card events per minute, zeros for quiet minutes between the first and last.
WITH timed AS (
  SELECT *, TRY_CAST("timestamp" AS TIMESTAMPTZ) AS ts FROM card_events WHERE TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NOT NULL
), c AS (
  SELECT date_trunc('minute', ts) AS minute, count(transaction_id) AS events FROM timed GROUP BY 1
), spine AS (
  SELECT unnest(generate_series((SELECT min(minute) FROM c), (SELECT max(minute) FROM c), INTERVAL 1 MINUTE)) AS minute
)
SELECT spine.minute, CAST(coalesce(c.events, 0) AS BIGINT) AS events FROM spine LEFT JOIN c USING (minute)
