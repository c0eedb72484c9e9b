-- Typed alert rows of every CSV data file, matched to each file's header by name.
WITH data AS (
  SELECT * FROM alert_csv_files
  WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '.%' OR regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\'
             OR regexp_matches(path, '(^|/)_[^/]*/'))
), files AS (
  SELECT path, string_split_regex(content, '\r?\n') AS lines FROM data WHERE path LIKE '%.csv' AND length >= 10
), hdr AS (
  SELECT path, lines, list_transform(string_split(lines[1], ','), lambda h: regexp_extract(trim(h), '[^/]*$')) AS header FROM files
), rows AS (
  SELECT path, header, generate_subscripts(lines, 1) AS i, unnest(lines) AS line FROM hdr
), cells AS (
  SELECT path, CAST(i AS INTEGER) AS line_no, header, string_split(line, ',') AS c FROM rows WHERE i >= 2 AND length(line) > 0
), v AS (
  SELECT path, line_no,
    CASE WHEN c[list_position(header, 'transaction_id')] = '""' THEN '' ELSE nullif(c[list_position(header, 'transaction_id')], '') END AS transaction_id,
    CASE WHEN c[list_position(header, 'timestamp')] = '""' THEN '' ELSE nullif(c[list_position(header, 'timestamp')], '') END AS "timestamp",
    CASE WHEN c[list_position(header, 'type')] = '""' THEN '' ELSE nullif(c[list_position(header, 'type')], '') END AS type,
    TRY_CAST(CASE WHEN c[list_position(header, 'amount')] = '""' THEN '' ELSE nullif(c[list_position(header, 'amount')], '') END AS DOUBLE) AS amount,
    TRY_CAST(CASE WHEN c[list_position(header, 'oldbalanceOrg')] = '""' THEN '' ELSE nullif(c[list_position(header, 'oldbalanceOrg')], '') END AS DOUBLE) AS oldbalanceOrg,
    TRY_CAST(CASE WHEN c[list_position(header, 'newbalanceOrig')] = '""' THEN '' ELSE nullif(c[list_position(header, 'newbalanceOrig')], '') END AS DOUBLE) AS newbalanceOrig,
    TRY_CAST(CASE WHEN c[list_position(header, 'oldbalanceDest')] = '""' THEN '' ELSE nullif(c[list_position(header, 'oldbalanceDest')], '') END AS DOUBLE) AS oldbalanceDest,
    TRY_CAST(CASE WHEN c[list_position(header, 'newbalanceDest')] = '""' THEN '' ELSE nullif(c[list_position(header, 'newbalanceDest')], '') END AS DOUBLE) AS newbalanceDest,
    TRY_CAST(CASE WHEN c[list_position(header, 'ml_score')] = '""' THEN '' ELSE nullif(c[list_position(header, 'ml_score')], '') END AS DOUBLE) AS ml_score,
    TRY_CAST(CASE WHEN c[list_position(header, 'is_fraud_ml')] = '""' THEN '' ELSE nullif(c[list_position(header, 'is_fraud_ml')], '') END AS INTEGER) AS is_fraud_ml,
    TRY_CAST(CASE WHEN c[list_position(header, 'high_amount_flag')] = '""' THEN '' ELSE nullif(c[list_position(header, 'high_amount_flag')], '') END AS INTEGER) AS high_amount_flag,
    TRY_CAST(CASE WHEN c[list_position(header, 'zero_balance_mismatch')] = '""' THEN '' ELSE nullif(c[list_position(header, 'zero_balance_mismatch')], '') END AS INTEGER) AS zero_balance_mismatch,
    TRY_CAST(CASE WHEN c[list_position(header, 'rule_flag')] = '""' THEN '' ELSE nullif(c[list_position(header, 'rule_flag')], '') END AS INTEGER) AS rule_flag,
    TRY_CAST(CASE WHEN c[list_position(header, 'anomaly_score')] = '""' THEN '' ELSE nullif(c[list_position(header, 'anomaly_score')], '') END AS DOUBLE) AS anomaly_score,
    CASE WHEN c[list_position(header, 'severity')] = '""' THEN '' ELSE nullif(c[list_position(header, 'severity')], '') END AS severity,
    TRY_CAST(CASE WHEN c[list_position(header, 'is_fraud_final')] = '""' THEN '' ELSE nullif(c[list_position(header, 'is_fraud_final')], '') END AS INTEGER) AS is_fraud_final,
    TRY_CAST(CASE WHEN c[list_position(header, 'is_fraud_true')] = '""' THEN '' ELSE nullif(c[list_position(header, 'is_fraud_true')], '') END AS INTEGER) AS is_fraud_true
  FROM cells
)
SELECT * FROM v
