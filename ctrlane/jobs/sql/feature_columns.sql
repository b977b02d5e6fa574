-- Columns of either table; features are in both and are not clicked, ID or seq.
WITH tr AS (SELECT column_name AS c FROM (DESCRIBE train_impressions)),
te AS (SELECT column_name AS c FROM (DESCRIBE test_impressions)),
a AS (SELECT c FROM tr UNION SELECT c FROM te)
SELECT a.c AS "column", a.c IN (SELECT c FROM tr) AS in_train, a.c IN (SELECT c FROM te) AS in_test,
       a.c IN (SELECT c FROM tr) AND a.c IN (SELECT c FROM te) AND a.c NOT IN ('clicked', 'ID', 'seq') AS is_feature,
       a.c IN (SELECT c FROM tr) AND a.c NOT IN (SELECT c FROM te) AS train_only
FROM a
