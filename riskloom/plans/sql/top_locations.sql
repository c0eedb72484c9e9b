-- Ten locations with the most card events.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, location) AS INTEGER) AS rank, location,
       CAST(count(*) AS BIGINT) AS events
FROM card_events WHERE location IS NOT NULL GROUP BY location ORDER BY events DESC, location LIMIT 10
