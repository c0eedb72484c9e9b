-- Per ledger column: position, name, type, rows and non-NULL values.
SELECT * FROM (VALUES
  (1, 'step', 'int', (SELECT count(*) FROM txn_history), (SELECT count(step) FROM txn_history)),
  (2, 'type', 'string', (SELECT count(*) FROM txn_history), (SELECT count(type) FROM txn_history)),
  (3, 'amount', 'double', (SELECT count(*) FROM txn_history), (SELECT count(amount) FROM txn_history)),
  (4, 'nameOrig', 'string', (SELECT count(*) FROM txn_history), (SELECT count(nameOrig) FROM txn_history)),
  (5, 'oldbalanceOrg', 'double', (SELECT count(*) FROM txn_history), (SELECT count(oldbalanceOrg) FROM txn_history)),
  (6, 'newbalanceOrig', 'double', (SELECT count(*) FROM txn_history), (SELECT count(newbalanceOrig) FROM txn_history)),
  (7, 'nameDest', 'string', (SELECT count(*) FROM txn_history), (SELECT count(nameDest) FROM txn_history)),
  (8, 'oldbalanceDest', 'double', (SELECT count(*) FROM txn_history), (SELECT count(oldbalanceDest) FROM txn_history)),
  (9, 'newbalanceDest', 'double', (SELECT count(*) FROM txn_history), (SELECT count(newbalanceDest) FROM txn_history)),
  (10, 'isFraud', 'int', (SELECT count(*) FROM txn_history), (SELECT count(isFraud) FROM txn_history)),
  (11, 'isFlaggedFraud', 'int', (SELECT count(*) FROM txn_history), (SELECT count(isFlaggedFraud) FROM txn_history))
) t(position, column_name, data_type, total_rows, non_null)
