-- Count and share of each fraud label, NULL included.
SELECT isFraud, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM txn_history GROUP BY isFraud
