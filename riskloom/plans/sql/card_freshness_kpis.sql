-- Card-event monitor headline at 2026-03-31T00:00:00Z.
WITH timed AS (
  SELECT *, TRY_CAST("timestamp" AS TIMESTAMPTZ) AS ts FROM card_events WHERE TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE ts > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 1 MINUTE) AS BIGINT) AS last_minute,
       avg(amount) AS mean_amount,
       (epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(max(ts))) / 1e6 AS seconds_since_newest
FROM timed
