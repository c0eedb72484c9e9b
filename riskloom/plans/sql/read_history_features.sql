-- The six features and integer label of every ledger row.
SELECT type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, CAST(isFraud AS INTEGER) AS isFraud
FROM txn_history
