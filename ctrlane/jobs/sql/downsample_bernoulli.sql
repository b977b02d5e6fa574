-- All clicks; a non-click kept when its salted unit hash is below min(1, 2 pos/neg).
WITH t AS (SELECT ID, coalesce(any_value(clicked), 0)::TINYINT AS clicked FROM train_impressions GROUP BY ID),
c AS (SELECT count(*) FILTER (WHERE clicked = 1) AS pos, count(*) FILTER (WHERE clicked <> 1) AS neg FROM t),
q AS (SELECT CASE WHEN neg = 0 THEN 1.0 ELSE least(1.0, 2.0 * pos / neg) END AS q FROM c)
SELECT ID, clicked FROM t, q
WHERE clicked = 1 OR ('0x' || substr(md5('bern:' || ID), 1, 8))::UBIGINT::DOUBLE / 4294967296.0 < q.q
