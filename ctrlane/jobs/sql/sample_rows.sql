-- The first 200,000 distinct IDs in salted hash order.
WITH t AS (SELECT DISTINCT ID FROM train_impressions)
SELECT ID FROM t ORDER BY ('0x' || substr(md5('sample:' || ID), 1, 8))::UBIGINT, ID LIMIT 200000
