-- Each search against each alert id, with the letters A to Z in lower case.
SELECT s.search, a.id, a.transaction_id
FROM alert_store a,
     (VALUES ('txn_12'), ('TXN_7'), ('_3'), ('99'), ('a1'), ('c0de'), ('-4'), ('n_1.'), ('%'), ('')) s(search)
WHERE contains(translate(a.transaction_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               translate(s.search, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
