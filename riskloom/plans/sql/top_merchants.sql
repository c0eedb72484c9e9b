-- Ten merchants with the most card events.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, merchant) AS INTEGER) AS rank, merchant,
       CAST(count(*) AS BIGINT) AS events
FROM card_events WHERE merchant IS NOT NULL GROUP BY merchant ORDER BY events DESC, merchant LIMIT 10
