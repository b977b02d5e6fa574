-- Non-clicks split into tune/final pools by hash mod 10; each pool keeps all clicks
-- and the first 2 pos non-clicks in salted hash order.
WITH t AS (SELECT ID, coalesce(any_value(clicked), 0)::TINYINT AS clicked FROM train_impressions GROUP BY ID),
c AS (SELECT count(*) FILTER (WHERE clicked = 1) AS pos FROM t),
n AS (SELECT ID, clicked, CASE WHEN ('0x' || substr(md5('pool:' || ID), 1, 8))::UBIGINT % 10 = 0 THEN 'tune' ELSE 'final' END AS pool FROM t WHERE clicked <> 1),
r AS (SELECT *, row_number() OVER (PARTITION BY pool ORDER BY ('0x' || substr(md5('neg:' || ID), 1, 8))::UBIGINT, ID) - 1 AS r FROM n)
SELECT 'tune' AS pool, ID, clicked FROM t WHERE clicked = 1
UNION ALL SELECT 'final', ID, clicked FROM t WHERE clicked = 1
UNION ALL SELECT pool, ID, clicked FROM r, c WHERE r < 2 * c.pos
