-- Items scored and flagged per fully scored, non-empty batch request.
WITH r AS (
  SELECT request_id, endpoint, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j
  FROM score_requests WHERE endpoint IN ('/predict', '/predict/batch')
), b AS (
  SELECT *, CASE WHEN endpoint = '/predict' THEN j IS NOT NULL
                 ELSE j IS NOT NULL AND json_type(j, '$.transactions') = 'ARRAY' END AS body_ok
  FROM r
), items AS (
  SELECT request_id, 0 AS item, j AS it FROM b WHERE body_ok AND endpoint = '/predict'
  UNION ALL
  SELECT request_id, CAST(i - 1 AS INTEGER) AS item, json_extract(j, '$.transactions[' || (i - 1) || ']') AS it
  FROM b, range(1, CAST(coalesce(json_array_length(j, '$.transactions'), 0) AS BIGINT) + 1) t(i)
  WHERE body_ok AND endpoint = '/predict/batch'
), typed AS (
  SELECT request_id, item, it,
         CASE WHEN json_type(it) = 'OBJECT' THEN it END AS o
  FROM items
), chk AS (
  SELECT request_id, item, o,
    CASE
      WHEN o IS NULL OR json_type(o, '$.type') IS NULL OR json_type(o, '$.type') = 'NULL' THEN 'missing_type'
      WHEN json_type(o, '$.type') <> 'VARCHAR' THEN 'invalid_type'
      WHEN json_type(o, '$.amount') IS NULL OR json_type(o, '$.amount') = 'NULL' THEN 'missing_amount'
      WHEN TRY_CAST(o ->> '$.amount' AS DOUBLE) IS NULL OR json_type(o, '$.amount') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_amount'
      WHEN json_type(o, '$.oldbalanceOrg') IS NULL OR json_type(o, '$.oldbalanceOrg') = 'NULL' THEN 'missing_oldbalanceOrg'
      WHEN TRY_CAST(o ->> '$.oldbalanceOrg' AS DOUBLE) IS NULL OR json_type(o, '$.oldbalanceOrg') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_oldbalanceOrg'
      WHEN json_type(o, '$.newbalanceOrig') IS NULL OR json_type(o, '$.newbalanceOrig') = 'NULL' THEN 'missing_newbalanceOrig'
      WHEN TRY_CAST(o ->> '$.newbalanceOrig' AS DOUBLE) IS NULL OR json_type(o, '$.newbalanceOrig') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_newbalanceOrig'
      WHEN json_type(o, '$.oldbalanceDest') IS NULL OR json_type(o, '$.oldbalanceDest') = 'NULL' THEN 'missing_oldbalanceDest'
      WHEN TRY_CAST(o ->> '$.oldbalanceDest' AS DOUBLE) IS NULL OR json_type(o, '$.oldbalanceDest') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_oldbalanceDest'
      WHEN json_type(o, '$.newbalanceDest') IS NULL OR json_type(o, '$.newbalanceDest') = 'NULL' THEN 'missing_newbalanceDest'
      WHEN TRY_CAST(o ->> '$.newbalanceDest' AS DOUBLE) IS NULL OR json_type(o, '$.newbalanceDest') NOT IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'invalid_newbalanceDest'
    END AS reason
  FROM typed
), flagged AS (
  SELECT *, bool_or(reason IS NOT NULL) OVER (PARTITION BY request_id) AS any_failed FROM chk
), scored AS (
  SELECT request_id, item, o ->> '$.transaction_id' AS transaction_id,
         coalesce(reason, CASE WHEN any_failed THEN 'batch_rejected' END) AS reject_reason,
         CASE WHEN reason IS NULL AND NOT any_failed THEN
           CAST((CASE WHEN o ->> '$.type' IN ('TRANSFER', 'CASH_OUT') THEN 40 ELSE 0 END)
              + (CASE WHEN TRY_CAST(o ->> '$.oldbalanceOrg' AS DOUBLE) = TRY_CAST(o ->> '$.amount' AS DOUBLE)
                       AND TRY_CAST(o ->> '$.newbalanceOrig' AS DOUBLE) = 0 THEN 90 ELSE 0 END)
              + least(floor(TRY_CAST(o ->> '$.amount' AS DOUBLE) / 5000), 50)
              + (CASE WHEN TRY_CAST(o ->> '$.oldbalanceDest' AS DOUBLE) = 0 THEN 20 ELSE 0 END) AS DOUBLE) / 200
         END AS s
  FROM flagged
), per_item AS (
  SELECT s.request_id, s.reject_reason, s.s FROM scored s JOIN b USING (request_id) WHERE b.endpoint = '/predict/batch'
)
SELECT request_id, CAST(count(*) AS INTEGER) AS total_scored, CAST(count(*) FILTER (WHERE s >= 0.9) AS INTEGER) AS total_flagged
FROM per_item GROUP BY request_id HAVING count(*) FILTER (WHERE reject_reason IS NOT NULL) = 0
