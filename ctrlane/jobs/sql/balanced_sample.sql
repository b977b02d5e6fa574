-- One non-click per click in hash order, then at most 400,000 rows in another hash order.
WITH t AS (SELECT ID, coalesce(any_value(clicked), 0)::TINYINT AS clicked FROM train_impressions GROUP BY ID),
c AS (SELECT count(*) FILTER (WHERE clicked = 1) AS pos FROM t),
r AS (SELECT ID, clicked, row_number() OVER (ORDER BY ('0x' || substr(md5('neg:' || ID), 1, 8))::UBIGINT, ID) - 1 AS r FROM t WHERE clicked <> 1),
s AS (SELECT ID, clicked FROM t WHERE clicked = 1 UNION ALL SELECT ID, clicked FROM r, c WHERE r < c.pos)
SELECT ID, clicked FROM s ORDER BY ('0x' || substr(md5('cap:' || ID), 1, 8))::UBIGINT, ID LIMIT 400000
