-- Per class, the first ceil(0.2 n) rows in salted hash order are held out.
WITH t AS (SELECT ID, coalesce(any_value(clicked), 0)::TINYINT AS clicked FROM train_impressions GROUP BY ID),
r AS (SELECT ID, clicked, row_number() OVER (PARTITION BY clicked ORDER BY ('0x' || substr(md5('holdout:' || ID), 1, 8))::UBIGINT, ID) - 1 AS r,
             count(*) OVER (PARTITION BY clicked) AS n FROM t)
SELECT ID, clicked, r < ceil(0.2 * n) AS is_valid FROM r
