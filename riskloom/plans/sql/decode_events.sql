-- Every topic message decoded into the nine event fields, with its log position.
-- The bare NaN token is not JSON to DuckDB, so it is read through a marker string.
WITH m AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp,
         regexp_replace(value, ':\s*NaN\s*([,}])', ': "__nan_token__"\1', 'g') AS v
  FROM txn_stream
), j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END AS o FROM m
), f AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp, o IS NOT NULL AS json_ok, o,
         CASE WHEN json_type(o, '$.transaction_id') = 'VARCHAR' THEN o ->> '$.transaction_id' END AS transaction_id,
         CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN o ->> '$.timestamp' END AS "timestamp",
         CASE WHEN json_type(o, '$.type') = 'VARCHAR' THEN o ->> '$.type' END AS type
  FROM j
)
SELECT kafka_partition, kafka_offset, kafka_timestamp, json_ok, transaction_id, "timestamp", type,
       CASE WHEN o ->> '$.amount' = '__nan_token__' THEN CAST('NaN' AS DOUBLE)
            WHEN json_type(o, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(o ->> '$.amount' AS DOUBLE) END AS amount,
       CASE WHEN o ->> '$.oldbalanceOrg' = '__nan_token__' THEN CAST('NaN' AS DOUBLE)
            WHEN json_type(o, '$.oldbalanceOrg') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(o ->> '$.oldbalanceOrg' AS DOUBLE) END AS oldbalanceOrg,
       CASE WHEN o ->> '$.newbalanceOrig' = '__nan_token__' THEN CAST('NaN' AS DOUBLE)
            WHEN json_type(o, '$.newbalanceOrig') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(o ->> '$.newbalanceOrig' AS DOUBLE) END AS newbalanceOrig,
       CASE WHEN o ->> '$.oldbalanceDest' = '__nan_token__' THEN CAST('NaN' AS DOUBLE)
            WHEN json_type(o, '$.oldbalanceDest') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(o ->> '$.oldbalanceDest' AS DOUBLE) END AS oldbalanceDest,
       CASE WHEN o ->> '$.newbalanceDest' = '__nan_token__' THEN CAST('NaN' AS DOUBLE)
            WHEN json_type(o, '$.newbalanceDest') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(o ->> '$.newbalanceDest' AS DOUBLE) END AS newbalanceDest,
       CASE WHEN json_type(o, '$.is_fraud_true') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(trunc(CAST(o ->> '$.is_fraud_true' AS DOUBLE)) AS INTEGER) END AS is_fraud_true
FROM f
